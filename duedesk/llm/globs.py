"""Match many glob patterns at once with a bit-parallel automaton (Shift-And, extended with self-loops)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from duedesk.llm.arrays import flatten

_STATE_WORDS_PER_BATCH = 1 << 16
_CONTINUATION_BYTES = range(0x80, 0xC0)
_LEADING_BYTES = [byte for byte in range(256) if byte not in _CONTINUATION_BYTES]
_ONE, _TOP_BIT = np.uint64(1), np.uint64(63)


class GlobAutomaton:
    """Full-string glob matcher, where ``*`` matches any sequence of characters and ``?`` any single character.

    Each pattern has a start bit followed by one bit per byte it consumes, set while the input so far
    matches up to that position. All patterns are packed into as many 64-bit words as needed, so each
    input byte advances them all with a shift and two masks: ``_accepts`` holds the states that the byte
    can transition into, and ``_loops`` the states it leaves active, such as those before a ``*``.
    """

    def __init__(self, patterns: Sequence[str]) -> None:
        n_words = (
            sum(len(pattern.replace("*", "").encode()) + 1 for pattern in patterns)
            // 64
            + 1
        )
        self._accepts, self._loops = np.zeros((2, 256, n_words), np.uint64)
        self._starts, self._finals = np.zeros((2, 1, n_words), np.uint64)
        self._pattern_at = np.full(64 * n_words + 1, -1, np.int32)
        bit = 0

        def set_bit(masks: np.ndarray, rows: Sequence[int]) -> None:
            masks[rows, bit // 64] |= _ONE << np.uint64(bit % 64)

        for pattern_index, pattern in enumerate(patterns):
            set_bit(self._starts, [0])
            for byte in pattern.encode():
                if byte == ord("*"):
                    set_bit(self._loops, range(256))
                    continue
                bit += 1
                if byte == ord("?"):
                    set_bit(self._accepts, _LEADING_BYTES)
                    set_bit(self._loops, _CONTINUATION_BYTES)
                else:
                    set_bit(self._accepts, [byte])
            set_bit(self._finals, [0])
            self._pattern_at[bit] = pattern_index
            bit += 1

    def first_match(self, texts: pa.Array) -> np.ndarray:
        """Return the index of the first matching pattern for each non-null text, or -1 if none matches."""
        data, offsets = flatten(texts)
        lengths = np.diff(offsets)
        by_length = lengths.argsort()
        matches = np.empty(len(texts), np.int32)
        batch_size = max(1, _STATE_WORDS_PER_BATCH // self._starts.size)
        for start in range(0, len(texts), batch_size):
            rows = by_length[start : start + batch_size]
            accepted = self._run(data, offsets[rows], lengths[rows]) & self._finals
            word_indices = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(rows)), word_indices]
            trailing_zeros = np.bitwise_count(~bits & (bits - _ONE))
            matches[rows] = np.where(
                bits != 0, self._pattern_at[64 * word_indices + trailing_zeros], -1
            )
        return matches

    def _run(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Advance all texts in lockstep and return their final states. Texts must be sorted by ascending length."""
        states = self._starts.repeat(len(starts), axis=0)
        for offset in range(lengths[-1]):
            n_finished = lengths.searchsorted(offset, side="right")
            state = states[n_finished:]
            byte = data[starts[n_finished:] + offset]
            shifted = state << _ONE
            shifted[:, 1:] |= state[:, :-1] >> _TOP_BIT
            state &= self._loops[byte]
            state |= shifted & self._accepts[byte]
        return states
