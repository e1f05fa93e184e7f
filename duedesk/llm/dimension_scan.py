"""Nearest-neighbour search of a query batch against a vector block, pruning on partial distances.

After a random rotation, the first d of D dimensions account for about d/D of any squared distance. If
that estimate already exceeds a query's search radius by a significant margin, the hypothesis that the
candidate is within the radius is rejected and its remaining dimensions are skipped. This is the
adaptive dimension sampling (ADSampling) of Gao and Long (2023).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from duedesk.llm.arrays import run_boundaries

# Upper bound on the rounding error, relative to the norm, of storing rotated vectors in single precision.
_ROUNDING_TOLERANCE = 2e-7


class VectorBlock(NamedTuple):
    """Vectors with their ids, and the rotated vectors as one contiguous matrix per group of columns."""

    ids: np.ndarray
    vectors: np.ndarray
    columns: list[np.ndarray]


@dataclass(frozen=True)
class DimensionScan:
    """Prunes every ``step`` dimensions after an orthogonal ``rotation``. A higher ``margin`` improves recall."""

    rotation: np.ndarray
    step: int
    margin: float

    @property
    def groups(self) -> list[slice]:
        n_dims = len(self.rotation)
        return [
            slice(start, min(start + self.step, n_dims))
            for start in range(0, n_dims, self.step)
        ]

    def column_blocks(self, vectors: np.ndarray) -> bytes:
        rotated = (vectors @ self.rotation).astype("<f4")
        return b"".join(rotated[:, group].tobytes() for group in self.groups)

    def block(
        self, ids: np.ndarray, vectors: np.ndarray, column_blocks: bytes
    ) -> VectorBlock:
        values = np.frombuffer(column_blocks, "<f4")
        n_rows = len(ids)
        columns = [
            values[n_rows * group.start : n_rows * group.stop].reshape(n_rows, -1)
            for group in self.groups
        ]
        return VectorBlock(ids, vectors, columns)

    def nearest(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        radii: np.ndarray,
        block: VectorBlock,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, vector ids and exact distances of each query's top ``k`` candidates; lower ids win ties."""
        queries = queries.astype(np.float64)
        query_idx, vector_idx = self.survivors(query_ids, queries, radii, block, k)
        distances = _l2_norms(queries[query_idx] - block.vectors[vector_idx])
        order = np.lexsort((block.ids[vector_idx], distances, query_idx))
        query_offsets = run_boundaries(query_idx[order])
        top_k = order[
            np.arange(len(order)) - query_offsets[:-1].repeat(np.diff(query_offsets))
            < k
        ]
        return (
            query_ids[query_idx[top_k]],
            block.ids[vector_idx[top_k]],
            distances[top_k],
        )

    def survivors(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        radii: np.ndarray,
        block: VectorBlock,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, vector) index pairs left after pruning, excluding self-matches by id."""
        rotated, (first_group, *remaining_groups) = queries @ self.rotation, self.groups
        query_prefix = rotated[:, first_group]
        columns = block.columns[0].astype(np.float64)
        partial_sq_dists = (
            np.square(query_prefix).sum(axis=1)[:, None]
            + np.square(columns).sum(axis=1)
            - 2 * query_prefix @ columns.T
        )
        non_self_mask = query_ids[:, None] != block.ids
        if len(block.ids) > k:
            # Any k candidates give an upper bound on the k-th nearest distance; use the closest by partial distance.
            seed_idx = np.where(non_self_mask, partial_sq_dists, np.inf).argpartition(
                k - 1, axis=1
            )[:, :k]
            radii = np.minimum(
                radii, _l2_norms(queries[:, None] - block.vectors[seed_idx]).max(axis=1)
            )
        sq_radii = np.square(radii + _ROUNDING_TOLERANCE * (radii + _l2_norms(queries)))

        query_idx, vector_idx = np.nonzero(
            non_self_mask
            & (
                partial_sq_dists
                <= self._plausible_share(first_group.stop) * sq_radii[:, None]
            )
        )
        partial_sq_dists = partial_sq_dists[query_idx, vector_idx]
        for group, columns in zip(remaining_groups, block.columns[1:]):
            diffs = rotated[:, group].take(query_idx, axis=0) - columns.take(
                vector_idx, axis=0
            )
            partial_sq_dists += np.einsum("ij,ij->i", diffs, diffs)
            keep_idx = np.flatnonzero(
                partial_sq_dists
                <= self._plausible_share(group.stop) * sq_radii[query_idx]
            )
            query_idx = query_idx[keep_idx]
            vector_idx = vector_idx[keep_idx]
            partial_sq_dists = partial_sq_dists[keep_idx]
        return query_idx, vector_idx

    def _plausible_share(self, n_dims: int) -> float:
        """Return the upper confidence bound on the fraction of a squared distance in the first ``n_dims`` dimensions."""
        return min(
            1.0, n_dims / len(self.rotation) * (1 + self.margin / n_dims**0.5) ** 2
        )


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors).sum(axis=-1))
