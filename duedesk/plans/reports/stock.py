"""Stock reports: item utilisation, idle items and the last borrowers of lost items."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from duedesk.functions.columns import zero_if_null
from duedesk.functions.fines import is_open
from duedesk.functions.status import AVAILABLE, LOST, has_status
from duedesk.policy import DEFAULT_POLICY, Policy, years_before
from duedesk.schemas import CATALOGUE, INT, LOANS, MEMBERS
from duedesk.sources.tables import read_tables


def merge_loan_intervals(loans: DataFrame, today: date) -> DataFrame:
    """Merge overlapping or adjacent loans into (item_id, start, end) intervals, capped at ``today``.

    ``end`` is exclusive. Loans are first aggregated to one row per item and start date, so each
    window partition is bounded by the number of dates rather than the number of loans.
    """
    intervals = (
        loans.select(
            "item_id",
            col("loan_date").alias("start"),
            least("return_date", lit(today)).alias("end"),
        )
        .filter(col("start") < col("end"))
        .groupBy("item_id", "start")
        .agg(F.max("end").alias("end"))
    )
    window = Window.partitionBy("item_id").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn(
        "opens", when(prev_max_end >= col("start"), 0).otherwise(1)
    )
    numbered = flagged.withColumn(
        "spell", F.sum("opens").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )
    merged = numbered.groupBy("item_id", "spell").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.drop("spell")


def compute_utilisation(
    catalogue: DataFrame, loans: DataFrame, today: date
) -> DataFrame:
    """Compute each item's days in stock and how many of them it was on loan. Overlapping loans count once."""
    stock = catalogue.select(
        "item_id",
        "added_date",
        least("lost_or_removed_date", lit(today)).alias("until"),
    )
    overlap_days = datediff(least("end", "until"), greatest("start", "added_date"))
    days_on_loan = when(
        isnotnull("start") & (overlap_days > 0), overlap_days
    ).otherwise(0)
    return (
        stock.join(merge_loan_intervals(loans, today), "item_id", "left")
        .groupBy(
            "item_id",
            greatest(datediff("until", "added_date"), lit(0)).alias("stock_days"),
        )
        .agg(
            F.sum(days_on_loan).cast(INT).alias("days_out"),
            F.max(days_on_loan).alias("longest_spell"),
        )
        .withColumn("utilisation", try_divide("days_out", "stock_days"))
    )


def find_idle_items(
    catalogue: DataFrame, loans: DataFrame, today: date, years: int
) -> DataFrame:
    """Return available items with no open loan that were neither added nor borrowed in the last ``years`` years."""
    cutoff_date = years_before(today, years)
    loan_stats = loans.groupBy("item_id").agg(
        count("*").alias("loan_count"),
        count_if(is_open()).alias("open_loans"),
        F.max("loan_date").alias("last_loan_date"),
    )
    last_activity_date = coalesce("last_loan_date", "added_date")
    return (
        catalogue.filter(has_status(AVAILABLE) & (col("added_date") < cutoff_date))
        .join(loan_stats, "item_id", "left")
        .withColumns(zero_if_null("loan_count", "open_loans"))
        .filter((last_activity_date < cutoff_date) & (col("open_loans") == 0))
        .select(
            "item_id",
            "item_title",
            "loan_count",
            "last_loan_date",
            datediff(lit(today), last_activity_date).alias("idle_days"),
        )
    )


def find_last_borrowers_of_lost_items(
    catalogue: DataFrame, loans: DataFrame, members: DataFrame, today: date
) -> DataFrame:
    """Return each lost item with its latest loan as of the loss date, or as of ``today`` if that date is null."""
    lost_items = catalogue.filter(has_status(LOST)).select(
        "item_id", "lost_or_removed_date"
    )
    last_loans = (
        loans.join(lost_items, "item_id")
        .filter(col("loan_date") <= coalesce("lost_or_removed_date", lit(today)))
        # If the aggregation reused the join's partitioning, AQE could not split a skewed item_id in the join.
        .hint("rebalance")
        .groupBy("item_id")
        .agg(
            F.max(
                struct(
                    "loan_date",
                    "loan_id",
                    "member_id",
                    is_open().alias("never_returned"),
                )
            ).alias("last")
        )
        .select("item_id", "last.*")
        .join(members, "member_id", "left")
    )
    return lost_items.join(last_loans, "item_id", "left").select(
        "item_id",
        "lost_or_removed_date",
        "loan_id",
        "member_id",
        "loan_date",
        "never_returned",
        "email_address",
    )


def item_utilisation(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute the share of each item's time in stock that it spent on loan, counting overlapping loans once."""
    return compute_utilisation(
        *read_tables(spark, data_dir, CATALOGUE, LOANS), policy.today
    )


def idle_stock(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY, years: int = 2
) -> DataFrame:
    """Find candidates for removal: available items that have not been borrowed for the given number of years."""
    return find_idle_items(
        *read_tables(spark, data_dir, CATALOGUE, LOANS), policy.today, years
    )


def lost_item_last_borrower(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find the last member to borrow each lost item before it was lost."""
    return find_last_borrowers_of_lost_items(
        *read_tables(spark, data_dir, CATALOGUE, LOANS, MEMBERS), policy.today
    )
