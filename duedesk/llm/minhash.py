"""Compute word shingles and MinHash signatures using one-permutation hashing with optimal densification."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from duedesk.llm.arrays import as_bytes, combine_hashes, window_hashes

_EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_set(text: bytes, size: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``size`` consecutive words.

    A shorter text yields one shingle of all its words, or none if it has no words. Lowercasing and
    whitespace splitting are ASCII-only.
    """
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(size, len(words))))))


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Return a 64-bit hash for each shingle in ``shingle_set``, in ascending order."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(word_hashes):
        return word_hashes
    hashes = np.sort(window_hashes(word_hashes, min(size, len(word_hashes))))
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def compute_signatures(hash_sets: list[np.ndarray], n_bins: int) -> np.ndarray:
    """Return one MinHash signature row per hash set. Every set must be non-empty.

    Two signatures match in a bin with probability equal to the Jaccard similarity of their sets.
    Each hash is assigned to one bin, which keeps its minimum, so a signature of any length costs one hash
    per shingle (Li, Owen and Zhang, 2012). Each empty bin then follows its own pseudo-random probe sequence,
    identical for every set, and copies the first originally occupied bin (Shrivastava, 2017).
    """
    minima = np.full(len(hash_sets) * n_bins, _EMPTY_BIN, np.uint64)
    hashes = np.concatenate([minima[:0], *hash_sets])
    row_starts = np.repeat(
        np.arange(len(hash_sets)) * n_bins, list(map(len, hash_sets))
    )
    np.minimum.at(
        minima,
        row_starts + (hashes % np.uint64(n_bins)).astype(np.intp),
        hashes >> np.uint64(1),
    )

    occupied = minima != _EMPTY_BIN
    empty_bins = np.flatnonzero(~occupied)
    bins = np.arange(n_bins, dtype=np.uint64)
    attempts = count()
    while len(empty_bins):
        probes = (
            combine_hashes([bins, np.uint64(next(attempts))]) % np.uint64(n_bins)
        ).astype(np.intp)
        source_bins = empty_bins + (probes - np.arange(n_bins))[empty_bins % n_bins]
        minima[empty_bins] = minima[source_bins]
        empty_bins = empty_bins.compress(~occupied[source_bins])
    return minima.reshape(len(hash_sets), n_bins)


@dataclass(frozen=True)
class MinHashSketcher:
    """Compute each text's shingle count, 128-bit shingle set digest, and LSH bucket for every band."""

    shingle_words: int
    bands: int
    rows_per_band: int

    schema = "n_shingles long, digest binary, buckets array<long>"

    def __call__(self, texts: pa.Array) -> list:
        hash_sets = [
            shingle_hashes(text, self.shingle_words) for text in as_bytes(texts)
        ]
        sizes = np.array(list(map(len, hash_sets)))
        signatures = compute_signatures(
            [hashes for hashes in hash_sets if len(hashes)],
            self.bands * self.rows_per_band,
        )
        band_rows = signatures.reshape(-1, self.bands, self.rows_per_band).transpose(
            2, 0, 1
        )
        buckets = (
            combine_hashes([np.arange(self.bands, dtype=np.uint64), *band_rows])
            .ravel()
            .view(np.int64)
        )
        offsets = np.append(0, np.cumsum(sizes > 0)) * self.bands
        digests = [
            xxh3_128_digest(hashes) if len(hashes) else None for hashes in hash_sets
        ]
        return [sizes, digests, pa.ListArray.from_arrays(offsets, buckets)]
