"""Arrays and a priority queue that spill to disk when they exceed a task's memory budget."""

from __future__ import annotations

import io
import mmap
import tempfile
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import BinaryIO

import numpy as np

from duedesk.llm.arrays import run_boundaries


@dataclass(frozen=True)
class Workspace:
    """Spill storage for a single task.

    Each array or queue uses at most about ``memory_bytes`` of heap. Spill files in ``folder`` are
    anonymous and deleted on close, even if the executor is killed, so a retried task starts clean.
    If no folder is set, everything stays in memory.
    """

    folder: str | None
    memory_bytes: int = 16 << 20

    @property
    def block(self) -> int:
        """The number of items processed per block."""
        return max(2, min(1 << 15, self.memory_bytes // 64))

    def blocks(self, size: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        )

    def file(self) -> BinaryIO:
        return tempfile.TemporaryFile(dir=self.folder) if self.folder else io.BytesIO()

    def mapped(self, file: BinaryIO, dtype: np.dtype) -> np.ndarray:
        """Return a non-empty file's contents as a writable array that remains valid after the file is closed."""
        file.flush()
        return np.frombuffer(
            mmap.mmap(file.fileno(), 0) if self.folder else bytearray(file.getvalue()),
            dtype,
        )

    def zeros(self, size: int, dtype: np.dtype) -> np.ndarray:
        n_bytes = size * np.dtype(dtype).itemsize
        if n_bytes <= self.memory_bytes or not self.folder:
            return np.zeros(size, dtype)
        with self.file() as file:
            file.truncate(n_bytes)
            return self.mapped(file, dtype)


class SuffixQueue:
    """A disk-backed priority queue of (rank, position, LCP length) tuples, lowest rank first.

    Each rank below ``size`` must be pushed exactly once, before it is due to be popped. Ranks are
    partitioned into pages. Only the current page is held in memory; tuples for a later page are
    appended to that page's spill file, which is read once, so all disk access is sequential.
    """

    def __init__(self, size: int, dtype: np.dtype, workspace: Workspace) -> None:
        self.size = size
        self._dtype = np.dtype(dtype)
        self._workspace = workspace
        self._page_size = max(
            1, min(size, workspace.memory_bytes // (2 * self._dtype.itemsize))
        )
        self._positions = np.empty(self._page_size, dtype)
        # A negative LCP is the sentinel for ranks not yet pushed and for the end of the page.
        self._common = np.full(self._page_size + 1, -1, dtype)
        self._page_start = self._cursor = 0
        self._files: dict[int, BinaryIO] = defaultdict(workspace.file)
        self._unwritten: list[np.ndarray] = []
        self._n_unwritten = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray, lcp: np.ndarray) -> None:
        is_later_page = ranks >= self._page_start + self._page_size
        if is_later_page.any():
            spill_indices = is_later_page.nonzero()[0]
            current_indices = (~is_later_page).nonzero()[0]
            entries = np.empty((len(spill_indices), 3), self._dtype)
            entries[:, 0], entries[:, 1], entries[:, 2] = (
                ranks[spill_indices],
                positions[spill_indices],
                lcp[spill_indices],
            )
            self._unwritten.append(entries)
            self._n_unwritten += len(spill_indices)
            if self._n_unwritten >= 4 * self._workspace.block:
                self._write_out()
            ranks = ranks[current_indices]
            positions = positions[current_indices]
            lcp = lcp[current_indices]
        self._place(ranks, positions, lcp)

    def pop(self) -> tuple[np.ndarray, np.ndarray]:
        """Return positions and LCP lengths for up to one block of ranks, stopping at the first rank not yet pushed."""
        if self._cursor == self._page_size:
            self._turn_page()
        start = self._cursor
        is_missing = self._common[start : start + self._workspace.block + 1] < 0
        is_missing[-1] = True
        self._cursor += int(is_missing.argmax())
        if self._cursor == start:
            raise IndexError(f"rank {self._page_start + start} was never pushed")
        return self._positions[start : self._cursor], self._common[start : self._cursor]

    def _place(self, ranks: np.ndarray, positions: np.ndarray, lcp: np.ndarray) -> None:
        page_offsets = np.subtract(ranks, self._page_start, dtype=np.intp)
        self._positions[page_offsets] = positions
        self._common[page_offsets] = lcp

    def _write_out(self) -> None:
        if not self._unwritten:
            return
        entries = np.concatenate(self._unwritten)
        self._unwritten, self._n_unwritten = [], 0
        page_ids = (entries[:, 0] // self._page_size).astype(
            np.min_scalar_type(self.size // self._page_size)
        )
        order = page_ids.argsort(kind="stable")
        page_ids = page_ids[order]
        entries = entries.take(order, axis=0)
        for start, stop in pairwise(run_boundaries(page_ids)):
            self._files[int(page_ids[start])].write(entries[start:stop])

    def _turn_page(self) -> None:
        self._write_out()
        self._page_start += self._page_size
        self._cursor = 0
        self._common.fill(-1)
        with self._files.pop(self._page_start // self._page_size, io.BytesIO()) as file:
            file.seek(0)
            while data := file.read(3 * self._dtype.itemsize * self._workspace.block):
                self._place(*np.frombuffer(data, self._dtype).reshape(-1, 3).T)
