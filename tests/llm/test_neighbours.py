"""Test nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest

from duedesk.llm.dimension_scan import DimensionScan
from duedesk.llm.neighbours import IndexConfig, build_index, find_nearest_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_dataframe, rows_of


def table(spark, rows):
    return with_conflicting_columns(
        make_dataframe(spark, "vec_id bigint, embedding array<float>", rows)
    )


def recall(neighbours, vectors):
    """Return recall@10 for (query_id, rank, vec_id, distance) rows, asserting that their distances are exact."""
    hits = 0
    for query_id in {row[0] for row in neighbours}:
        distances = np.linalg.norm(vectors.astype(float) - vectors[query_id], axis=1)
        distances[query_id] = inf
        _, ranks, ids, scores = zip(*(row for row in neighbours if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and sorted(zip(scores, ids)) == list(
            zip(scores, ids)
        )
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(distances.argsort(kind="stable")[:10]))
    return hits / len(neighbours)


def test_recall_is_high_with_small_blocks_and_many_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 40))
    vectors = (
        centres[rng.integers(12, size=3000)] + rng.normal(size=(3000, 40))
    ).astype("f4")
    vectors[::3] = vectors[0]
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    index = build_index(
        embeddings_df, indexing=IndexConfig(max_sample=1500, block_values=4000)
    )
    neighbours = rows_of(
        find_nearest_neighbours(index, embeddings_df.filter("vec_id % 50 = 0"))
    )
    assert (
        len(neighbours) == 600
        and recall([row for row in neighbours if row[0] % 3], vectors) >= 0.9
    )
    assert [row[2:] for row in neighbours if row[0] == 150] == [
        (vec_id, 0.0) for vec_id in range(0, 30, 3)
    ]
    assert index.quantiser.probes < len(index.quantiser.centroids) / 2
    assert sum(len(block.ids) for block in index.blocks.collect()) == 8 * len(vectors)


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [nan, 1.0],
        [1.0, -inf],
        [1.0, 0.0, 0.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (4, [1.0, 2.0]),
        (3, [1.0, -2.0]),
        (3, [1.0, -2.0]),
        (2, [4.0, 4.0]),
    ]
    embeddings_df = table(
        spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = find_nearest_neighbours(
        build_index(embeddings_df),
        embeddings_df.filter("vec_id IS NULL OR vec_id NOT IN (2, 3, 4)"),
    )
    assert rows_of(neighbours_df) == [(1, 1, 3, 2.0), (1, 2, 4, 2.0), (1, 3, 2, 5.0)]


def test_empty_index_returns_no_neighbours(spark):
    assert not find_nearest_neighbours(
        build_index(table(spark, [])), table(spark, [(1, [1.0])])
    ).collect()


def test_prunes_distant_candidates_before_reading_all_dimensions():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(500, 128))
    vectors[:11] = vectors[0] + 0.3 * rng.normal(size=(11, 128))
    scan = DimensionScan(
        np.linalg.qr(rng.normal(size=(128, 128)))[0], step=16, margin=2.1
    )
    block = scan.block(np.arange(500), vectors, scan.column_blocks(vectors))
    read_counts = []

    class ReadTrackingArray(np.ndarray):
        def take(self, indices, axis):
            read_counts.append(len(indices))
            return np.asarray(self).take(indices, axis)

    block.columns[1:] = [
        columns.view(ReadTrackingArray) for columns in block.columns[1:]
    ]
    _, ids, _ = scan.nearest(
        np.zeros(1, int), vectors[:1], np.array([inf]), block, k=10
    )
    assert sorted(ids) == list(range(1, 11)) and max(read_counts) < 25
