"""Convert texts to templates: token sequences with typed placeholders for numbers, names and units."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from string import ascii_letters, whitespace
from struct import Struct

import numpy as np
import pyarrow as pa
import regex
from xxhash import xxh3_64_intdigest

from duedesk.llm.arrays import combine_hashes, window_hashes
from duedesk.llm.words import WordCache

WORD, NUMBER, NAME, UNIT = range(4)

# Numbers written as English words.
NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
)
# Singular forms and symbols for units of length, mass, volume, time, speed, currency and proportion.
UNITS = frozenset(
    """mm cm km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot
    feet ft yard mile mg kg milligram gram kilogram ton tonne ounce oz pound lb ml milliliter millilitre
    liter litre pint quart gallon second minute hour day week month year mph kph dollar cent euro yen rupee
    usd eur gbp percent degree $ € £ ¥ % °""".split()
)
# Common English sentence starters, which are not classified as names when capitalised.
SENTENCE_STARTERS = frozenset(
    """a after all an and are as at before but by calculate do does each every find for from given he her his
    how i if in is it its of on she so suppose that the their then there these they this to we what when
    where which who why with you""".split()
)

# Scripts written without spaces produce one token per character.
_TOKEN_PATTERN = regex.compile(
    r"\d+(?:[.,:/]\d+)*|[\p{Han}\p{Hiragana}\p{Katakana}$€£¥%°]|[[\p{L}\p{M}]--[\p{Han}\p{Hiragana}\p{Katakana}]]+",
    regex.VERSION1,
)
_RECORD_DTYPE = np.dtype([("value", "<u8"), ("kind", "u1")])
_PACK_RECORD = Struct("<QB").pack


def tokenize(text: str) -> list[tuple[str, int]]:
    """Return the case-folded value and kind of each token, dropping punctuation and whitespace."""
    tokens, stripped = [], text.strip()
    for token in (
        [stripped]
        if stripped.isascii() and stripped.isalpha()
        else _TOKEN_PATTERN.findall(unicodedata.normalize("NFKC", text))
    ):
        value = token.casefold()
        if token[0].isdigit() or value in NUMBER_WORDS:
            kind = NUMBER
        elif value in UNITS or value.removesuffix("s") in UNITS:
            kind = UNIT
        else:
            kind = (
                NAME if token[0].isupper() and value not in SENTENCE_STARTERS else WORD
            )
        tokens.append((value, kind))
    return tokens


class BloomFilter:
    """A two-probe Bloom filter, with no false negatives and few false positives."""

    def __init__(self, bits: np.ndarray) -> None:
        self._bits = bits

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        candidates = np.flatnonzero(self._is_set(hashes))
        return candidates[self._is_set(hashes[candidates] >> np.uint64(32))]

    def _is_set(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes.view(np.int64) & (8 * len(self._bits) - 1)
        return (
            self._bits.take(bit_indices >> 3) >> (bit_indices & 7).astype(np.uint8) & 1
        ).view(bool)


class TemplateWindows:
    """Compute each text's token count and the sliding windows over its template.

    Each window has a position, a template hash and ``slots``, which holds the hash of the original
    value for each placeholder and 0 for other tokens. Names are detected only by capitalisation, so a
    window with a name is emitted twice: with the placeholder, and with the plain word to match case variants.

    A window with too few plain words is *dense*: its template would match any sequence of numbers.
    It is hashed on its literal values instead, which detects exact copies. To detect copies with different
    values, wider enclosing windows with enough plain words are also emitted as templates.
    """

    schema = "n_tokens int, windows array<struct<at: int, template: long, slots: array<long>>>"

    def __init__(
        self,
        widths: Sequence[int],
        window: int,
        min_words: int,
        bloom_filter: BloomFilter | None = None,
    ) -> None:
        """Windows span ``window`` tokens, or ``widths[0]`` around a dense one. Templates need ``min_words`` plain words.

        If ``bloom_filter`` is given, matching windows of all ``widths`` are emitted. Otherwise, the
        remaining widths are used only for texts with exactly that many tokens.
        """
        self._widths = widths
        self._window = window
        self._min_words = min_words
        self._wanted = bloom_filter
        self._tokens = WordCache(
            _pack_token_records, _RECORD_DTYPE, _token_boundary_table()
        )

    def __call__(self, texts: pa.Array) -> list:
        records, bounds = self._tokens(texts)
        values = records["value"].copy()
        kinds = records["kind"].copy()
        windows = [set() for _ in texts]
        # Emit literal windows in the pass that treats names as plain words, where density is case-insensitive.
        for is_slot, literals in (
            (kinds != WORD, None),
            ((kinds != WORD) & (kinds != NAME), values),
        ):
            template = np.where(is_slot, kinds, values)
            slots = (values * is_slot).view(np.int64)
            for width in self._widths:
                for starts, hashes in self._hashes(template, literals, ~is_slot, width):
                    for row, *window in self._windows(
                        starts, hashes, slots, bounds, width
                    ):
                        windows[row].add(tuple(window))
        return [np.diff(bounds).astype(np.int32), list(map(sorted, windows))]

    def _hashes(
        self,
        template: np.ndarray,
        literals: np.ndarray | None,
        is_word: np.ndarray,
        width: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (starts, hashes) for the template windows of the given width, then for any literal windows."""

        def hash_windows(
            values: np.ndarray, mask: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            starts = np.flatnonzero(mask)
            return starts, combine_hashes(
                values[starts + shift] for shift in range(width)
            )

        has_min_words = _window_counts(is_word, width) >= self._min_words
        if width > self._window:
            is_dense = _window_counts(is_word, self._window) < self._min_words
            yield hash_windows(
                template,
                has_min_words
                & (_window_counts(is_dense, width - self._window + 1) > 0),
            )
        else:
            yield np.flatnonzero(has_min_words), window_hashes(template, width)[
                has_min_words
            ]
            if literals is not None:
                yield hash_windows(literals, ~has_min_words)

    def _windows(
        self,
        starts: np.ndarray,
        hashes: np.ndarray,
        slots: np.ndarray,
        bounds: np.ndarray,
        width: int,
    ) -> Iterator[tuple]:
        if self._wanted:
            match_indices = self._wanted.passing(hashes)
            starts = starts[match_indices]
            hashes = hashes[match_indices]
        rows = bounds.searchsorted(starts, side="right") - 1
        window_slots = slots[starts[:, None] + np.arange(width)]
        is_valid = starts + width <= bounds[rows + 1]
        if not self._wanted and width not in (self._window, self._widths[0]):
            is_valid &= np.diff(bounds)[rows] == width
        columns = rows, starts - bounds[rows], hashes.view(np.int64)
        return zip(
            *(column[is_valid].tolist() for column in columns),
            map(tuple, window_slots[is_valid].tolist()),
        )


def _window_counts(flags: np.ndarray, width: int) -> np.ndarray:
    """Count the set flags in each sliding window of ``width`` elements."""
    counts = np.zeros(max(len(flags) - width + 1, 0), np.min_scalar_type(width))
    for shift in range(width):
        counts += flags[shift : shift + len(counts)].view(np.uint8)
    return counts


def _token_boundary_table() -> np.ndarray:
    """Build the byte-pair boundary table. Tokens contain no whitespace, and punctuation only after a digit."""
    is_boundary = np.zeros((256, 256), bool)
    is_boundary[:, list(whitespace.encode())] = True
    is_boundary[np.ix_(list(ascii_letters.encode()), list(b"!,.:;?"))] = True
    return is_boundary


def _pack_token_records(words: list[str]) -> Iterator[bytes]:
    for word in words:
        yield b"".join(
            [
                _PACK_RECORD(xxh3_64_intdigest(value), kind)
                for value, kind in tokenize(word)
            ]
        )
