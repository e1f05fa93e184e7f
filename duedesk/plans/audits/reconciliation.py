"""Reconcile stored item statuses and fines against the loans they are derived from."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from duedesk.functions.columns import zero_if_null
from duedesk.functions.fines import days_late, is_open, money_sum, calculate_fine
from duedesk.functions.status import AVAILABLE, ON_LOAN, OVERDUE, has_status
from duedesk.functions.text import folded
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import CATALOGUE, FINES, LOANS, MONEY
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store
from duedesk.sources.tables import read_tables


def find_status_mismatches(
    catalogue: DataFrame, loans: DataFrame, today: date
) -> DataFrame:
    """Return circulating items whose status differs from the ``expected_status`` implied by their ``open_loans``."""
    open_loan_stats = (
        loans.filter(is_open())
        .groupBy("item_id")
        .agg(count("*").alias("open_loans"), F.min("due_date").alias("first_due"))
    )
    expected = (
        when(isnull("first_due"), AVAILABLE)
        .when(col("first_due") < today, OVERDUE)
        .otherwise(ON_LOAN)
    )
    return (
        catalogue.filter(has_status(AVAILABLE, ON_LOAN, OVERDUE))
        .join(open_loan_stats, "item_id", "left")
        .withColumns({"expected_status": expected, **zero_if_null("open_loans")})
        .filter(folded("current_status") != folded("expected_status"))
        .drop("first_due")
    )


def find_fine_mismatches(
    loans: DataFrame, fines: DataFrame, policy: Policy
) -> DataFrame:
    """Return loans whose total fines differ from the assessed amount, with the type of mismatch."""
    charges = fines.groupBy("loan_id").agg(
        money_sum("fine_owed").alias("charged"), count("*").alias("fine_rows")
    )
    assessed = calculate_fine(
        coalesce(days_late(policy.today), lit(0)), policy.daily_rate
    )
    finding = (
        when(col("fine_rows") == 0, "not_charged")
        .when(col("assessed") == 0, "not_late")
        .when(col("difference") < 0, "undercharged")
        .otherwise("overcharged")
    )
    return (
        loans.select("loan_id", assessed.alias("assessed"))
        .join(charges, "loan_id", "left")
        .withColumns(zero_if_null("charged", "fine_rows"))
        .withColumn("difference", (col("charged") - col("assessed")).cast(MONEY))
        .filter(col("difference") != 0)
        .withColumn("finding", finding)
    )


def item_status_reconciliation(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Find and correct items whose status is inconsistent with their loans. Lost and removed items are skipped."""
    store = Store(spark, data_dir, store_dir)
    mismatches = materialise(
        find_status_mismatches(*store.read_all(CATALOGUE, LOANS), policy.today)
    )
    store.upsert(
        CATALOGUE,
        mismatches.withColumn("current_status", col("expected_status")),
        "item_id",
    )
    store.publish()
    return mismatches.select(
        "item_id", "current_status", "expected_status", "open_loans"
    )


def fine_reconciliation(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Find loans whose recorded fines differ from the amount assessed for their overdue days."""
    return find_fine_mismatches(*read_tables(spark, data_dir, LOANS, FINES), policy)
