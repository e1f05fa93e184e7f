"""Connected components for grouping transitively linked rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    min_by,
    posexplode,
    xxhash64,
)

from duedesk.operators.joins import join_summary
from duedesk.sources.scratch import materialise


def _min_by_hash(node_col: str) -> Column:
    """Aggregate to the node with the smallest hash, which gives a deterministic pseudo-random order.

    With natural ordering, a chain of ascending ids would shrink by only one node per iteration.
    """
    return min_by(node_col, xxhash64(node_col))


def star_edges(memberships: DataFrame, link_cols: Sequence[str]) -> DataFrame:
    """Return edges (a, b) from each ``node`` to one hub among the nodes with the same ``link_cols`` values.

    A star gives the same connectivity as a clique, with only one edge per node.
    """
    hubs = memberships.groupBy(*link_cols).agg(
        _min_by_hash("node").alias("b"), count("*").alias("_nodes")
    )
    spokes = join_summary(
        memberships, hubs.filter(col("_nodes") > 1), list(link_cols), "inner"
    )
    return spokes.select(col("node").alias("a"), "b").filter(col("a") != col("b"))


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each node of the undirected edges (a, b), with one root node per component.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours, and
    drops the resulting self-loops. The graph shrinks geometrically, so even a long chain takes a
    logarithmic number of iterations. Adjacency lists are never collected.
    """
    leader_mappings = []
    edges = materialise(_orient_edges(edges, "a", "b"))
    while not edges.isEmpty():
        leaders = _select_leaders(edges)
        leader_mappings.append(leaders)
        edges = materialise(_contract_edges(edges, leaders))

    roots = leader_mappings.pop() if leader_mappings else edges.toDF("node", "root")
    for leaders in reversed(leader_mappings):
        final_roots = roots.select(
            col("node").alias("root"), col("root").alias("final")
        )
        roots = join_summary(leaders, final_roots, "root").select(
            "node", coalesce("final", "root").alias("root")
        )
    return roots


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return the edges as (a, b), where b is the endpoint with the smaller hash."""
    endpoints = array(src_col, dst_col)
    min_hash_index = (xxhash64(dst_col) < xxhash64(src_col)).cast("int")
    return edges.select(
        endpoints[1 - min_hash_index].alias("a"), endpoints[min_hash_index].alias("b")
    )


def _select_leaders(edges: DataFrame) -> DataFrame:
    candidates = edges.select(explode(array("a", "b")).alias("node"), "b")
    return candidates.groupBy("node").agg(_min_by_hash("b").alias("root"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    # Join on b, the hub side, first. If joined second, a hub's edges would be near-identical and
    # compress too well for size-based skew detection to find the hot key.
    for endpoint in ("b", "a"):
        edges = join_summary(
            edges, leaders.toDF(endpoint, f"new_{endpoint}"), endpoint, "inner"
        )
    return _orient_edges(
        edges.filter(col("new_a") != col("new_b")), "new_a", "new_b"
    ).distinct()


def group_linked_rows(
    df: DataFrame, key: str, link_cols: Sequence[Column]
) -> DataFrame:
    """Return materialised (key, root) per row, linking rows that share a non-null string in any of ``link_cols``."""
    memberships = df.select(
        col(key).alias("node"), posexplode(array(*link_cols)).alias("kind", "value")
    )
    roots = find_connected_components(
        star_edges(memberships.filter(isnotnull("value")), ["kind", "value"])
    )
    grouped = df.select(key).join(roots.withColumnRenamed("node", key), key, "left")
    return materialise(grouped.select(key, coalesce("root", key).alias("root")))
