"""Link catalogue items that are copies, editions or misspellings of the same work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, lit, to_json

from duedesk.functions.text import folded, isbn_key, word_set
from duedesk.operators.components import group_linked_rows
from duedesk.operators.joins import salted_join
from duedesk.operators.similarity import find_similar_sets
from duedesk.schemas import CATALOGUE, LOANS
from duedesk.sources.scratch import materialise
from duedesk.sources.tables import read_table, read_tables


def group_items_by_work(catalogue: DataFrame, loans: DataFrame) -> DataFrame:
    """Return every item with its work's id (lowest item id), item count and loan count."""
    title_and_author = to_json(array(folded("item_title"), folded("author")))
    grouped = group_linked_rows(
        catalogue, "item_id", [title_and_author, isbn_key("isbn")]
    )
    works = (
        grouped.join(loans.groupBy("item_id").count(), "item_id", "left")
        .groupBy("root")
        .agg(
            F.min("item_id").alias("work_id"),
            count("*").alias("work_items"),
            coalesce(F.sum("count"), lit(0)).alias("work_loans"),
        )
    )
    return salted_join(grouped, works, "root", "work_items", "item_id").drop("root")


def find_near_duplicate_titles(catalogue: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of titles whose token set similarity is at least ``threshold``.

    Items with the same token set are deduplicated to one title, represented by their lowest item id.
    """
    titles = catalogue.groupBy(word_set("item_title").alias("tokens")).agg(
        F.min("item_id").alias("set_id")
    )
    return find_similar_sets(materialise(titles), threshold).toDF(
        "item_a", "item_b", "similarity"
    )


def catalogue_work_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group copies and editions into works, linked transitively by ISBN or title and author, and total their loans."""
    return group_items_by_work(*read_tables(spark, data_dir, CATALOGUE, LOANS))


def similar_titles(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find near-duplicate catalogue titles as candidates for merging records."""
    return find_near_duplicate_titles(read_table(spark, data_dir, CATALOGUE), threshold)
