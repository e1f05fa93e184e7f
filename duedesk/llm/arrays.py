"""NumPy and Arrow helpers for the code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2 << 20
# 2^64 divided by the golden ratio, the usual multiplier of multiplicative hashing.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the offsets that bound each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_at(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``flatten``; ``bounds`` count bytes, whatever the type of ``data``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def as_strings(texts: pa.Array) -> list[str]:
    """Bytes that aren't UTF-8 become replacement characters."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def run_boundaries(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return changes.nonzero()[0]


def iter_chunk_slices(bounds: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Ranges of whole rows that hold about ``size`` units each, given the offsets that bound the rows."""
    return (
        slice(*edges)
        for edges in pairwise(run_boundaries(bounds[:-1] // size).tolist())
    )


def combine_hashes(parts: Iterable[np.ndarray]) -> np.ndarray:
    """One well-mixed hash per element of equally shaped uint64 arrays. Their order matters."""
    result = np.uint64(1)
    for part in parts:
        result = (result + part) * GOLDEN_RATIO
        result ^= result >> np.uint64(32)
    return result


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The hash of every ``width`` consecutive uint64 values."""
    count = max(len(values) - width + 1, 0)
    return combine_hashes(values[shift : shift + count] for shift in range(width))


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
