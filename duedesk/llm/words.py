"""Encode texts word by word, caching the result for each distinct word."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duedesk.llm.arrays import as_bytes, flatten, split_at

# Together these limit each cache to 72 MB.
_MAX_WORDS = 1_500_000
_MAX_BYTES = 32 << 20
_SLOTS = 1 << 22
_MAX_WORD_BYTES = 48

# Flags the second-to-last UTF-8 byte of each non-ASCII whitespace character.
_IS_MULTIBYTE_SPACE_BYTE = np.zeros(256, bool)
_IS_MULTIBYTE_SPACE_BYTE[
    [chr(code).encode()[-2] for code in range(0x80, 0x3001) if chr(code).isspace()]
] = True


class WordCache:
    """Maps texts to numeric sequences, caching an encoding that never depends on context across word boundaries.

    A text is split into *words* between any two bytes a and b for which ``split_table[a, b]`` is true,
    except after a non-ASCII whitespace character. ``encode`` takes a list of words and returns each
    word's values as the bytes of a ``dtype`` array.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[bytes]],
        dtype: np.dtype,
        split_table: np.ndarray,
    ) -> None:
        self._convert = encode
        self._dtype = np.dtype(dtype)
        self._joints = split_table.T.ravel()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated values of all texts and the offsets that delimit each text."""
        data, text_offsets = flatten(texts)
        word_offsets = self._word_edges(data, text_offsets)
        words = split_at(data, word_offsets).dictionary_encode()
        values, offsets = flatten(self._look_up(words.dictionary).take(words.indices))
        return (
            values.view(self._dtype),
            offsets[np.searchsorted(word_offsets, text_offsets)]
            // self._dtype.itemsize,
        )

    def _word_edges(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            is_boundary[1:-1] = self._joints[
                np.ndarray(len(data) - 1, "<u2", data, strides=1)
            ]
        multibyte_ends = np.flatnonzero(is_boundary[1:] & (data >= 0x80))
        is_boundary[multibyte_ends + 1] = ~_IS_MULTIBYTE_SPACE_BYTE[
            data[multibyte_ends - 1]
        ]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        word_bytes = as_bytes(words)
        slots = np.fromiter(map(hash, word_bytes), np.int64, len(word_bytes)) % _SLOTS
        cached_words, values = self._table.at(slots)
        is_miss = pc.not_equal(cached_words, words)
        miss_indices = np.flatnonzero(is_miss.to_numpy(zero_copy_only=False))
        uncached_words = [
            word_bytes[i].decode(errors="replace") for i in miss_indices.tolist()
        ]
        encoded = pa.array(list(self._convert(uncached_words)), pa.large_binary())
        self._table.add(slots[miss_indices], words.take(miss_indices), encoded)
        return pc.replace_with_mask(values, is_miss, encoded)

    @cached_property
    def _table(self) -> _WordHashTable:
        return _WordHashTable()


class _WordHashTable:
    """A hash table that interleaves words and values in one buffer, using a third of the memory of a dict.

    Each slot points to the first word that hashed to it, or to the empty sentinel entry 0.
    """

    def __init__(self) -> None:
        self._entries = np.zeros(_SLOTS, np.int32)
        self._data = np.zeros(_MAX_BYTES, np.uint8)
        self._bounds = np.zeros(2 * _MAX_WORDS + 1, np.int64)
        self._count = 1

    def at(self, slots: np.ndarray) -> tuple[pa.Array, pa.Array]:
        stored = split_at(self._data, self._bounds[: 2 * self._count + 1])
        entries = self._entries[slots]
        return stored.take(2 * entries), stored.take(2 * entries + 1)

    def add(self, slots: np.ndarray, words: pa.Array, values: pa.Array) -> None:
        to_insert = np.flatnonzero(
            (self._entries[slots] == 0)
            & (np.diff(flatten(words)[1]) <= _MAX_WORD_BYTES)
        )
        interleaved = np.column_stack((to_insert, to_insert + len(words))).ravel()
        data, offsets = flatten(pa.concat_arrays([words, values]).take(interleaved))
        used_bytes = self._bounds[2 * self._count]
        new_count = self._count + len(to_insert)
        if 2 * new_count >= len(self._bounds) or used_bytes + len(data) > len(
            self._data
        ):
            # Evict the newest half of the entries, since the earliest words tend to be the most frequent.
            self._count = (self._count + 1) // 2
            self._entries[self._entries >= self._count] = 0
            return
        self._data[used_bytes : used_bytes + len(data)] = data
        self._bounds[2 * self._count : 2 * new_count + 1] = used_bytes + offsets
        self._entries[slots[to_insert]] = np.arange(self._count, new_count)
        self._count = new_count
