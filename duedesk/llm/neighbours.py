"""Approximate nearest neighbour search with an inverted file (IVF) index and an adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid, and lists are stored as blocks of
bounded size. A query first searches its nearest list to get a search radius. It then probes the next
nearest lists, using that radius to prune most candidates after scanning only some of their dimensions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import inf

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import FloatType

from duedesk.llm.arrays import run_boundaries
from duedesk.llm.dimension_scan import DimensionScan
from duedesk.llm.frames import bounded_sample
from duedesk.llm.tasks import prepare_workers
from duedesk.sources.scratch import materialise

_VALUES_PER_BATCH = 1 << 22
_SAMPLE_ROWS_PER_LIST = 20
_CALIBRATION_QUERIES = 500
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class IndexConfig:
    """Index settings. Centroids are fitted on at most ``max_sample`` vectors; all vectors are indexed.

    The probe count is the smallest that achieves ``target_recall`` against brute force on that
    sample. A block holds about ``block_values`` values. ``step`` and ``margin`` are passed to
    ``DimensionScan``.
    """

    max_sample: int = 20_000
    target_recall: float = 0.98
    block_values: int = 1 << 16
    step: int = 16
    margin: float = 2.1
    seed: int = 0


@dataclass(frozen=True)
class Quantiser:
    """Coarse quantiser: the centroids, the number of lists probed per query, and the recall measured on the sample."""

    centroids: np.ndarray
    probes: int
    sample_recall: float


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index. ``blocks`` is a materialised table of (list, ids, vectors, rotated) with vectors of ``dtype``."""

    blocks: DataFrame
    quantiser: Quantiser
    scan: DimensionScan
    dtype: str
    block_rows: int


def build_index(
    vectors: DataFrame, k: int = 10, indexing: IndexConfig = IndexConfig()
) -> VectorIndex:
    """Build an index over all valid (vec_id, embedding) rows, tuned for ``k``-nearest-neighbour search.

    A row is skipped if its id is null, or if its vector is null, is all zeros, contains a null or
    non-finite value, or doesn't have the most common dimension. Duplicate rows count once, other columns
    are ignored, and input without valid rows gives an empty index.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    is_float32 = (
        getattr(vectors.select("embedding").schema[0].dataType, "elementType", None)
        == FloatType()
    )
    dtype = "float32" if is_float32 else "float64"
    dim_counts = (
        _filter_valid_vectors(vectors, dtype)
        .groupBy(size("embedding").alias("size"))
        .count()
    )
    dim, n_vectors = dim_counts.orderBy(desc("count"), "size").first() or (1, 0)
    valid_vectors = _filter_valid_vectors(vectors, dtype).filter(
        size("embedding") == dim
    )

    sampled_embeddings = (
        bounded_sample(valid_vectors, "vec_id", indexing.max_sample)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    # Duplicates would waste centroids and inflate the measured recall by trivially matching each other.
    sample = np.unique(_to_matrix(sampled_embeddings, dim), axis=0)
    rng = np.random.default_rng(indexing.seed)
    quantiser = _fit_quantiser(
        rng.permutation(sample), round(n_vectors**0.5), k, indexing.target_recall
    )
    scan = DimensionScan(
        np.linalg.qr(rng.normal(size=(dim, dim)))[0], indexing.step, indexing.margin
    )

    block_rows = max(1, indexing.block_values // dim)
    partitioned = _partition_by_list(
        valid_vectors.withColumn("radius", lit(inf)), quantiser, nearest_only=True
    )
    build_blocks = partial(
        _build_index_blocks, spark.sparkContext.broadcast(scan), block_rows
    )
    blocks = materialise(
        partitioned.mapInArrow(
            build_blocks, "list long, ids binary, vectors binary, rotated binary"
        )
    )
    return VectorIndex(blocks, quantiser, scan, dtype, block_rows)


def find_nearest_neighbours(
    index: VectorIndex, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Return (query_id, rank, vec_id, distance) for the approximate ``k`` nearest neighbours of each query.

    Queries are (vec_id, embedding) rows. Distances are Euclidean, computed in double precision on the
    original vectors, and ties are broken by the smaller vec_id. A query never matches its own id, and
    gets fewer than ``k`` rows only if the index has too few vectors. Queries that ``build_index``
    would skip return no rows, and queries are deduplicated by id.
    """
    valid_queries = _filter_valid_vectors(queries, index.dtype).filter(
        size("embedding") == len(index.scan.rotation)
    )
    unique_queries = materialise(
        valid_queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )
    initial_probes = _partition_by_list(
        unique_queries.withColumn("radius", lit(inf)),
        index.quantiser,
        nearest_only=True,
    )
    initial_matches = materialise(_rank_top_k(_search(index, initial_probes, k), k))

    radii = initial_matches.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), col("distance").alias("radius")
    )
    bounded_queries = unique_queries.join(radii, "vec_id", "left").fillna(inf, "radius")
    extra_matches = _search(
        index,
        _partition_by_list(bounded_queries, index.quantiser, nearest_only=False),
        k,
    )
    return _rank_top_k(initial_matches.drop("rank").union(extra_matches), k).select(
        "query_id", "rank", "vec_id", "distance"
    )


def _filter_valid_vectors(vectors: DataFrame, dtype: str) -> DataFrame:
    element_type = "float" if dtype == "float32" else "double"
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{element_type}>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < inf)
    return typed_vectors.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    by_distance = Window.partitionBy("query_id").orderBy("distance", "vec_id")
    # With dense_rank, the top-k limit is applied before the shuffle and duplicate rows share a rank.
    return (
        candidates.withColumn("rank", dense_rank().over(by_distance))
        .filter(col("rank") <= k)
        .distinct()
    )


def _fit_quantiser(
    sample: np.ndarray, n_lists: int, k: int, target_recall: float
) -> Quantiser:
    """Run k-means on a shuffled sample, then calibrate the probe count against its exact neighbours."""
    n_lists = min(n_lists, len(sample) // _SAMPLE_ROWS_PER_LIST)
    if n_lists < 2:
        return Quantiser(np.zeros((1, sample.shape[1])), 1, 1.0)
    centroids = sample[-n_lists:].astype(np.float64)
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _brute_force_knn(sample, centroids, 1)[:, 0]
        for list_id in np.unique(assignments):
            centroids[list_id] = sample[assignments == list_id].mean(
                axis=0, dtype=np.float64
            )

    queries = sample[:_CALIBRATION_QUERIES]
    true_lists = _brute_force_knn(sample, centroids, 1)[
        _brute_force_knn(queries, sample, k + 1)[:, 1:], 0
    ]
    list_ranks = _brute_force_knn(queries, centroids, n_lists).argsort(axis=1)
    true_list_ranks = np.take_along_axis(list_ranks, true_lists, axis=1)
    n_probes = int(np.quantile(true_list_ranks, target_recall, method="higher")) + 1
    return Quantiser(centroids, n_probes, float(np.mean(true_list_ranks < n_probes)))


def _brute_force_knn(points: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each point's exact ``k`` nearest targets, nearest first."""
    targets = targets.astype(np.float64, copy=False)
    squared_norms = np.einsum("ij,ij->i", targets, targets)
    neighbours = []
    for chunk in np.array_split(
        points, len(points) * len(targets) // _VALUES_PER_BATCH + 1
    ):
        scores = squared_norms - 2 * (chunk @ targets.T)
        neighbours.append(
            scores.argmin(axis=1)[:, None]
            if k == 1
            else scores.argsort(kind="stable")[:, :k].copy()
        )
    return np.concatenate(neighbours)


def _to_matrix(embeddings: pa.ListArray, dim: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(-1, dim)


def _partition_by_list(
    vectors: DataFrame, quantiser: Quantiser, nearest_only: bool
) -> DataFrame:
    """Return one (vec_id, embedding, radius, list) row per vector and assigned list, sorted by list.

    Range partitioning on (list, vec_id) spreads a skewed list over many tasks.
    """
    assign = partial(
        _assign_lists,
        vectors.sparkSession.sparkContext.broadcast(quantiser),
        nearest_only,
    )
    assigned = vectors.mapInArrow(
        assign, vectors.withColumn("lists", lit(None).cast("array<long>")).schema
    )
    exploded = assigned.select(
        "vec_id", "embedding", "radius", explode("lists").alias("list")
    )
    return exploded.repartitionByRange("list", "vec_id").sortWithinPartitions(
        "list", "vec_id"
    )


def _assign_lists(
    quantiser: Broadcast, nearest_only: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    centroids = quantiser.value.centroids
    n_probes = quantiser.value.probes
    for batch in batches:
        points, radii = (
            _to_matrix(batch["embedding"], centroids.shape[1]),
            batch["radius"].to_numpy(),
        )
        probe_order = _brute_force_knn(
            points, centroids, 1 if nearest_only else len(centroids)
        )
        if nearest_only:
            lists = list(probe_order)
        else:
            # A query with fewer than k matches in its nearest list has no radius, so it probes all others to fill its top k.
            lists = [
                list_ids[1 : n_probes if radius < inf else None]
                for list_ids, radius in zip(probe_order, radii)
            ]
        yield batch.append_column("lists", pa.array(lists, pa.list_(pa.int64())))


def _split_batches_by_list(
    batches: Iterable[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in pairwise(run_boundaries(batch["list"].to_numpy())):
            rows = batch[start:stop]
            rows = rows.take(run_boundaries(rows["vec_id"].to_numpy())[:-1])
            yield from (
                rows[offset : offset + block_rows]
                for offset in range(0, len(rows), block_rows)
            )


def _build_block_row(rows: pa.RecordBatch, **extra_columns: bytes) -> pa.RecordBatch:
    ids = rows["vec_id"].to_numpy().tobytes()
    vectors = rows["embedding"].flatten().to_numpy().tobytes()
    return pa.RecordBatch.from_pylist(
        [
            {
                "list": rows["list"][0].as_py(),
                "ids": ids,
                "vectors": vectors,
                **extra_columns,
            }
        ]
    )


def _build_index_blocks(
    scan: Broadcast, block_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _split_batches_by_list(batches, block_rows):
        yield _build_block_row(
            rows,
            rotated=scan.value.column_blocks(
                _to_matrix(rows["embedding"], len(scan.value.rotation))
            ),
        )


def _build_query_blocks(
    block_rows: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _split_batches_by_list(batches, block_rows):
        yield _build_block_row(rows, radii=rows["radius"].to_numpy().tobytes())


def _search(index: VectorIndex, probes: DataFrame, k: int) -> DataFrame:
    """Return the top (query_id, vec_id, distance) matches for each query block and index block of the same list."""
    build_blocks = partial(_build_query_blocks, index.block_rows)
    query_blocks = probes.mapInArrow(
        build_blocks, "list long, ids binary, vectors binary, radii binary"
    )
    # Salt the join key with as many lanes as the list has blocks, so a large list is searched by many tasks.
    # The sample size bounds the number of lists, so the counts are safe to broadcast.
    block_counts = broadcast(
        index.blocks.groupBy("list").agg(count("*").alias("lanes"))
    )
    index_blocks = index.blocks.join(block_counts, "list").withColumn(
        "lane", pmod(xxhash64("ids"), "lanes")
    )
    query_blocks = query_blocks.toDF("list", "query_ids", "queries", "radii").join(
        block_counts, "list"
    )
    query_blocks = query_blocks.withColumn(
        "lane", explode(sequence(lit(0), col("lanes") - 1))
    )
    tiles = query_blocks.drop("lanes").join(
        index_blocks.drop("lanes"), ["list", "lane"]
    )
    search = partial(
        _search_tiles,
        probes.sparkSession.sparkContext.broadcast(index.scan),
        index.dtype,
        k,
    )
    return tiles.mapInArrow(search, "query_id long, vec_id long, distance double")


def _search_tiles(
    shared: Broadcast, dtype: str, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    scan = shared.value
    for tile in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        ids, query_ids = (
            np.frombuffer(tile[name], np.int64) for name in ("ids", "query_ids")
        )
        vectors = np.frombuffer(tile["vectors"], dtype).reshape(len(ids), -1)
        queries = np.frombuffer(tile["queries"], dtype).reshape(len(query_ids), -1)
        block = scan.block(ids, vectors, tile["rotated"])
        radii = np.frombuffer(tile["radii"])
        chunk_size = max(1, _VALUES_PER_BATCH // vectors.size)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(queries), chunk_size)
        ):
            matches = scan.nearest(
                query_ids[chunk], queries[chunk], radii[chunk], block, k
            )
            yield pa.record_batch(list(matches), ["query_id", "vec_id", "distance"])
