"""Item co-occurrence and PageRank on the bipartite member-item graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duedesk.operators.overlap import find_overlapping_sets
from duedesk.operators.propagation import bipartite_pagerank
from duedesk.schemas import LOANS
from duedesk.sources.scratch import materialise
from duedesk.sources.tables import read_table


def get_member_item_pairs(loans: DataFrame) -> DataFrame:
    """Return the distinct (member_id, item_id) pairs as a materialised DataFrame."""
    return materialise(loans.select("member_id", "item_id").distinct())


def find_co_borrowed_pairs(member_items: DataFrame, min_shared: int) -> DataFrame:
    """Return (item_a, item_b, shared_borrowers, similarity) for pairs sharing at least ``min_shared`` borrowers."""
    borrower_sets = member_items.select(
        col("item_id").alias("set_id"), col("member_id").alias("element")
    )
    return find_overlapping_sets(borrower_sets, min_shared).toDF(
        "item_a", "item_b", "shared_borrowers", "similarity"
    )


def items_borrowed_together(
    spark: SparkSession, data_dir: str, min_shared: int = 5
) -> DataFrame:
    """Find item pairs with at least ``min_shared`` borrowers in common."""
    return find_co_borrowed_pairs(
        get_member_item_pairs(read_table(spark, data_dir, LOANS)), min_shared
    )


def item_influence_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank items by PageRank on the member-item graph, which limits the effect of repeat and bulk borrowing."""
    member_items = get_member_item_pairs(read_table(spark, data_dir, LOANS))
    ranked = bipartite_pagerank(
        member_items, "item_id", "member_id", iterations, damping
    )
    return ranked.withColumnRenamed("degree", "borrowers")
