"""Community detection for members and items with shared reading interests.

Individual loans are a noisy signal: members borrow outside their interests, institutions borrow
across all subjects, and some items are universally popular. Communities are therefore defined by
modularity: sets of members and items with more edges among them than their degrees predict by chance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from duedesk.operators.joins import salted_join, union_all
from duedesk.operators.modularity import bipartite_communities
from duedesk.plans.readership.borrowing import get_member_item_pairs
from duedesk.schemas import CATALOGUE, LOANS
from duedesk.sources.scratch import materialise
from duedesk.sources.tables import read_tables


def find_communities(loans: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Assign each member and item with a loan to exactly one community, returning one row per node.

    ``affinity`` is the fraction of the node's edges that stay within its community, and
    ``leading_title`` is the title of the community's item with the most borrowers.
    """
    members, items = bipartite_communities(
        get_member_item_pairs(loans), "member_id", "item_id"
    )
    nodes_by_kind = {
        "member": members,
        "item": items.join(
            catalogue.select("item_id", "item_title"), "item_id", "left"
        ),
    }
    nodes = materialise(
        union_all(
            df.withColumnRenamed(f"{kind}_id", "node_id").withColumn(
                "node_kind", lit(kind)
            )
            for kind, df in nodes_by_kind.items()
        )
    )
    popularity_order = when(isnotnull("item_title"), struct(-col("degree"), "node_id"))
    community_stats = nodes.groupBy("label").agg(
        count("*").alias("nodes"),
        count_if(col("node_kind") == "member").alias("community_members"),
        count_if(col("node_kind") == "item").alias("community_items"),
        min_by("item_title", popularity_order).alias("leading_title"),
    )
    return salted_join(nodes, community_stats, "label", "nodes", "node_id").select(
        "node_kind",
        "node_id",
        col("label").alias("community_id"),
        (col("ties") / col("degree")).alias("affinity"),
        "community_members",
        "community_items",
        "leading_title",
    )


def reading_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities of members and items with shared reading interests, since the catalogue has no subjects."""
    return find_communities(*read_tables(spark, data_dir, LOANS, CATALOGUE))
