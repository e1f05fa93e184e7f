"""Score propagation along the edges of a graph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from duedesk.operators.blocks import BLOCKS_PER_TASK
from duedesk.operators.joins import join_summary
from duedesk.session import shuffle_partitions
from duedesk.sources.scratch import materialise

_CHECKPOINT_INTERVAL = 5
_MIN_EDGES_PER_TASK = 25_000


def bipartite_pagerank(
    edges: DataFrame, ranked_col: str, other_col: str, iterations: int, damping: float
) -> DataFrame:
    """Return (ranked_col, degree, score): PageRank for one side of a bipartite graph, with initial scores of 1.

    ``edges`` must be materialised, with one row per (``ranked_col``, ``other_col``) pair. One side's
    scores depend only on the other side's scores from the previous iteration, so each iteration computes
    only the side that contributes to the result. Edges are partitioned once per direction and cached.
    A high-degree node's edges are salted across several buckets, and its score is replicated to each.
    """
    edge_count = edges.count()
    num_partitions = min(
        shuffle_partitions(edges.sparkSession), 1 + edge_count // _MIN_EDGES_PER_TASK
    )
    num_buckets = ceil(
        col("degree") / (1 + edge_count // (BLOCKS_PER_TASK * num_partitions))
    )

    def compute_degrees(side: str) -> DataFrame:
        return edges.groupBy(side).agg(count("*").alias("degree"))

    def partition_edges(source: str, target: str) -> DataFrame:
        salt = pmod(xxhash64(target), coalesce(num_buckets, lit(1))).alias("lane")
        salted_df = join_summary(
            edges, compute_degrees(source).filter(num_buckets > 1), source
        ).select(source, target, salt)
        return (
            salted_df.repartition(num_partitions, source, "lane")
            .sortWithinPartitions(source, "lane")
            .persist()
        )

    edges_by_source = {
        ranked_col: partition_edges(ranked_col, other_col),
        other_col: partition_edges(other_col, ranked_col),
    }
    try:
        source, target = (
            (other_col, ranked_col) if iterations % 2 else (ranked_col, other_col)
        )
        scores = compute_degrees(source).withColumn("score", lit(1.0))
        for remaining in reversed(range(iterations)):
            scores = _propagate_scores(
                scores, edges_by_source[source], source, target, num_buckets, damping
            )
            source, target = target, source
            if remaining % _CHECKPOINT_INTERVAL == 0:
                scores = materialise(scores)
        return scores
    finally:
        for cached_edges in edges_by_source.values():
            cached_edges.unpersist()


def _propagate_scores(
    scores: DataFrame,
    edges: DataFrame,
    source: str,
    target: str,
    num_buckets: Column,
    damping: float,
) -> DataFrame:
    contributions = scores.select(
        source,
        explode(sequence(lit(0), num_buckets - 1)).alias("lane"),
        (col("score") / col("degree")).alias("share"),
    )
    return (
        edges.join(contributions.hint("merge"), [source, "lane"])
        .groupBy(target)
        .agg(
            count("*").alias("degree"),
            (1 - damping + damping * F.sum("share")).alias("score"),
        )
    )
