"""Build a shard's suffix array and longest common prefix (LCP) array by external induced sorting.

This is SA-IS (Nong, Zhang and Chan, 2009), run through priority queues and extended to LCP values
following Bingmann, Fischer and Osipov (2013). A suffix is *S-type* (small) if it sorts before the one
that starts a symbol later, otherwise *L-type* (large). An *LMS* suffix (S*, stored in ``stars``) is an
S-type suffix that follows an L-type one. Given the sorted LMS suffixes, an ascending scan induces the
order of the L-type suffixes, and a descending scan that of the S-type ones. LMS suffixes are sorted
by naming the LMS substrings and recursing on the reduced string of names, which is at most half as long.

A *typed* symbol is twice the original value, plus one if its suffix is S-type. This preserves the order
and gives the two types separate buckets. Tuples pass through disk-backed queues, and each level's texts
and results are memory-mapped once they are large, so heap usage doesn't grow with the shard size.
"""

from __future__ import annotations

import numpy as np

from duedesk.llm.arrays import run_boundaries
from duedesk.llm.spill import SuffixQueue, Workspace

_LARGE, _SMALL = 0, 1


def build_suffix_array(
    data: np.ndarray, workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of a byte array, and each suffix's LCP with the previous one, in bytes."""
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    text = workspace.zeros(len(data) + 1, np.uint16)
    for block in workspace.blocks(len(data)):
        text[block] = data[block] + np.uint16(1)
    suffixes, lcp = _RecursionLevel(text, 257, workspace).sort()
    # Adjacent suffixes whose typed symbols differ may still share one more run of equal bytes.
    for block in workspace.blocks(len(data)):
        block_lcp = lcp[1:][block]
        block_lcp += _common_prefix_lengths(
            text,
            suffixes[block] + block_lcp,
            suffixes[1:][block] + block_lcp,
            workspace,
        )
    return suffixes[1:], lcp[1:]


class _RecursionLevel:
    """One level of the SA-IS recursion.

    The text must have at least two symbols, all below ``alphabet_size``, and end in a unique zero sentinel.
    """

    def __init__(
        self, text: np.ndarray, alphabet_size: int, workspace: Workspace
    ) -> None:
        self.workspace = workspace
        self.index = np.int32 if len(text) < 1 << 30 else np.int64
        self.text = _classify_suffixes(
            text, np.uint16 if alphabet_size <= 1 << 15 else self.index, workspace
        )
        # Per typed symbol: the total number of suffixes, and the number visited by the ascending scan.
        self.counts, self.visited = self._zeros(2 * alphabet_size), self._zeros(
            2 * alphabet_size
        )
        lms_positions = self._zeros(len(text) // 2)
        n_lms = 0
        for block in workspace.blocks(len(text)):
            symbols = self.text[block]
            types = np.append(self.text[block.start - 1], symbols) & 1
            lms_offsets = np.flatnonzero(types[1:] > types[:-1])
            np.add.at(self.counts, symbols, self.index(1))
            np.add.at(self.visited, symbols[lms_offsets], self.index(1))
            lms_positions[n_lms : n_lms + len(lms_offsets)] = lms_offsets + block.start
            n_lms += len(lms_offsets)
        self.visited[_LARGE::2] = self.counts[_LARGE::2]
        self.stars = lms_positions[:n_lms]

    def sort(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array and the LCP array, measured in typed symbols."""
        return self._induce(*self._sorted_stars())

    def _zeros(self, size: int) -> np.ndarray:
        return self.workspace.zeros(size, self.index)

    def _sorted_stars(self) -> tuple[np.ndarray, np.ndarray]:
        order, names, n_names = self._named_pieces()
        if n_names < len(names):
            order, lcp = _RecursionLevel(names, n_names, self.workspace).sort()
        else:
            lcp = self._zeros(len(names))
        # Convert LCPs from names to symbols: the matching LMS substrings plus the LCP of the first differing pair.
        for block in self.workspace.blocks(len(order) - 1):
            previous = order[block]
            current = order[1:][block]
            block_lcp = lcp[1:][block]
            left = self.stars.take(previous + block_lcp)
            right = self.stars.take(current + block_lcp)
            block_lcp[:] = (
                left
                - self.stars.take(previous)
                + _common_prefix_lengths(self.text, left, right, self.workspace)
            )
        for block in self.workspace.blocks(len(order)):
            order[block] = self.stars.take(order[block])
        return order, lcp

    def _named_pieces(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the LMS substring indices in sorted order, each substring's name, and the distinct name count."""
        suffixes, _ = self._induce(self.stars, None)
        lms_id_by_position = self._zeros(len(self.text))
        for block in self.workspace.blocks(len(self.stars)):
            lms_id_by_position[self.stars[block]] = np.arange(
                block.start + 1, block.stop + 1
            )
        order, n_filled = self._zeros(len(self.stars)), 0
        for block in self.workspace.blocks(len(suffixes)):
            lms_ids = lms_id_by_position.take(suffixes[block])
            lms_ids = lms_ids.compress(lms_ids > 0) - 1
            order[n_filled : n_filled + len(lms_ids)] = lms_ids
            n_filled += len(lms_ids)

        # The sentinel sorts first and keeps the name 0.
        names, last_name = self._zeros(len(order)), 0
        for block in self.workspace.blocks(len(order) - 1):
            current = order[1:][block]
            starts = self.stars.take(current)
            lengths = self.stars.take(current + 1) - starts + 1
            lcp = _common_prefix_lengths(
                self.text,
                self.stars.take(order[block]),
                starts,
                self.workspace,
                lengths,
            )
            names[current] = last_name + np.cumsum(lcp < lengths)
            last_name = int(names[current[-1]])
        return order, names, last_name + 1

    def _induce(
        self, lms_positions: np.ndarray, lms_lcp: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Induce the order of all suffixes from the LMS suffixes, and the LCP array too if ``lms_lcp`` is given."""
        size = len(self.text)
        with_lcp = lms_lcp is not None
        suffixes = self._zeros(size)
        lcp = self._zeros(size + 1)

        ascending = SuffixQueue(int(self.visited.sum()), self.index, self.workspace)
        next_rank_asc = self._bucket_starts(self.visited)
        for block in self.workspace.blocks(len(lms_positions)):
            order, ranks, _, _ = _assign_bucket_ranks(
                self.text.take(lms_positions[block]), next_rank_asc
            )
            ascending.push(
                ranks,
                lms_positions[block][order],
                (lms_lcp if with_lcp else lcp)[block][order],
            )
        self._scan(ascending, next_rank_asc, _LARGE, suffixes, lcp, with_lcp)

        descending = SuffixQueue(size, self.index, self.workspace)
        next_rank_desc = self._bucket_starts(self.counts, step=-1)
        for block in self.workspace.blocks(ascending.size):
            symbols = self.text.take(suffixes[block])
            l_type_offsets = np.flatnonzero(symbols & 1 == _LARGE)
            symbols = symbols[l_type_offsets]
            # The descending scan reverses each bucket, so a suffix takes its LCP with its ascending-order successor.
            ranks = (
                next_rank_desc.take(symbols)
                + next_rank_asc.take(symbols)
                - (l_type_offsets + block.start + 1)
            )
            descending.push(
                ranks, suffixes[block][l_type_offsets], lcp[1:][block][l_type_offsets]
            )
        self._scan(
            descending, next_rank_desc, _SMALL, suffixes[::-1], lcp[:0:-1], with_lcp
        )
        # Correct the sentinel's position, which was induced from position 0 as -1.
        suffixes[0] = size - 1
        return suffixes, lcp[:size]

    def _bucket_starts(self, counts: np.ndarray, step: int = 1) -> np.ndarray:
        starts = self._zeros(len(counts))
        np.cumsum(counts[::step][:-1], dtype=self.index, out=starts[::step][1:])
        return starts

    def _scan(
        self,
        queue: SuffixQueue,
        next_rank: np.ndarray,
        suffix_type: int,
        suffixes: np.ndarray,
        lcp: np.ndarray,
        with_lcp: bool,
    ) -> None:
        """Drain the queue into ``suffixes`` and ``lcp``, enqueuing each predecessor of type ``suffix_type``."""
        minima = _LcpMinima(self._zeros(len(next_rank)))
        n_popped = 0
        while n_popped < queue.size:
            positions, block_lcp = queue.pop()
            block = slice(n_popped, n_popped + len(positions))
            suffixes[block], lcp[block], n_popped = positions, block_lcp, block.stop

            symbols = self.text.take(positions - 1)
            inducers = (symbols & 1 == suffix_type).nonzero()[0]
            order, ranks, boundaries, buckets = _assign_bucket_ranks(
                symbols[inducers], next_rank
            )
            inducers = inducers[order]
            if with_lcp:
                induced_lcp = (
                    minima.since_last_inducer(block_lcp, inducers, boundaries, buckets)
                    + 1
                )
            else:
                induced_lcp = block_lcp[: len(inducers)]
            queue.push(ranks, positions[inducers] - 1, induced_lcp)


class _LcpMinima:
    """Range minimum queries over the LCP values popped during a scan.

    The LCP of two adjacent suffixes in a bucket is one more than that of their inducers, which is the
    minimum LCP popped between them. For earlier blocks, only a monotonic stack is kept: the values
    with no smaller value after them.
    """

    def __init__(self, since: np.ndarray) -> None:
        # Tuples are numbered from 1. A bucket with no inducer yet points to tuple 0, whose value is -1.
        self._since, self._next = since, 1
        self._top = np.array([np.iinfo(since.dtype).max], since.dtype)
        self._stair_at = np.zeros(1, np.int64)
        self._stair_values = np.array([-1, self._top[0]], since.dtype)

    def since_last_inducer(
        self,
        block_lcp: np.ndarray,
        inducers: np.ndarray,
        boundaries: np.ndarray,
        buckets: np.ndarray,
    ) -> np.ndarray:
        """Consume the next block and return each inducer's range minimum. Inducers must be grouped by bucket."""
        stack_size = len(self._stair_at)
        values = np.concatenate((self._stair_values[:-1], block_lcp, self._top))
        minima = np.empty(len(inducers), block_lcp.dtype)
        if len(inducers):
            group_starts = boundaries[:-1]
            minima[1:] = np.minimum.reduceat(values, inducers + (stack_size + 1))[:-1]
            prior_minima = self._stair_values[
                self._stair_at.searchsorted(self._since[buckets])
            ]
            minima[group_starts] = np.minimum(
                prior_minima, np.minimum.accumulate(block_lcp)[inducers[group_starts]]
            )
            self._since[buckets] = inducers[boundaries[1:] - 1] + (self._next + 1)

        reverse_cummin = np.minimum.accumulate(values[::-1])[::-1]
        stack_indices = run_boundaries(reverse_cummin)[1:] - 1
        n_kept = stack_indices.searchsorted(stack_size)
        self._stair_at = np.concatenate(
            (
                self._stair_at[:n_kept],
                stack_indices[n_kept:-1] + (self._next - stack_size),
            )
        )
        self._stair_values = values[stack_indices]
        self._next += len(block_lcp)
        return minima


def _assign_bucket_ranks(
    symbols: np.ndarray, next_rank: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Assign each symbol the next free rank in its bucket, in input order.

    Returns the symbols' sort order, their ranks in that order, the group boundaries and each group's bucket.
    """
    order = symbols.argsort(kind="stable")
    symbols = symbols[order]
    boundaries = run_boundaries(symbols)
    group_starts = boundaries[:-1]
    buckets = symbols[group_starts].astype(np.intp)
    sizes = boundaries[1:] - group_starts
    start_ranks = next_rank[buckets]
    next_rank[buckets] = start_ranks + sizes
    return (
        order,
        (start_ranks - group_starts).repeat(sizes) + np.arange(len(symbols)),
        boundaries,
        buckets,
    )


def _classify_suffixes(
    text: np.ndarray, dtype: np.dtype, workspace: Workspace
) -> np.ndarray:
    typed = workspace.zeros(len(text), dtype)
    typed[-1] = _SMALL
    text_reversed = text[::-1]
    typed_reversed = typed[::-1]
    for block in workspace.blocks(len(text) - 1):
        following = text_reversed[block]
        current = text_reversed[1:][block]
        # A run of equal symbols inherits the type of its last symbol.
        types = np.append(typed_reversed[block.start] & 1, current < following)
        run_ends = np.maximum.accumulate(
            (current != following) * np.arange(1, len(current) + 1)
        )
        typed_reversed[1:][block] = 2 * current + types[run_ends]
    return typed


def _common_prefix_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    workspace: Workspace,
    limits: np.ndarray | None = None,
) -> np.ndarray:
    """Return the LCP length for each pair of distinct positions. Comparison may stop early at ``limits``."""
    lcp = (text.take(left) == text.take(right)).astype(left.dtype)
    active, n_compared = lcp.nonzero()[0], 1
    while len(active):
        # Compare one symbol at a time while many pairs are active; grow the window exponentially for the last few.
        width = max(1, min(n_compared, workspace.block // (8 * len(active))))
        offsets = np.arange(n_compared, n_compared + width)[:, None]
        equal = text.take(left[active] + offsets, mode="clip") == text.take(
            right[active] + offsets, mode="clip"
        )
        if width > 1:
            equal = np.logical_and.accumulate(equal)
        lcp[active] = n_compared + equal.sum(axis=0, dtype=lcp.dtype)
        n_compared += width
        active = active.compress(
            equal[-1] if limits is None else equal[-1] & (limits[active] > n_compared)
        )
    return lcp
