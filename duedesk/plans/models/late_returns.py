"""Predict which loans will be returned late, using features available at checkout."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff, greatest, lit, log1p

from duedesk.functions.fines import is_open
from duedesk.plans.models.classifier import (
    Quantisation,
    publish_predictions,
    with_target_encoding,
)
from duedesk.plans.reports.circulation import normalise_item_types
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import CATALOGUE, LOANS
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store


def build_late_return_cases(
    loans: DataFrame, catalogue: DataFrame, learn_before: date, today: date
) -> DataFrame:
    """Build labelled cases from loans due before today, with target encodings for member and item type."""
    cases = (
        loans.filter(col("due_date") < today)
        .join(normalise_item_types(catalogue), "item_id", "left")
        .select(
            "loan_id",
            "member_id",
            coalesce("item_type", lit("")).alias("item_type"),
            datediff("due_date", "loan_date").alias("days_allowed"),
            (is_open() | (col("return_date") > col("due_date"))).alias("label"),
            (col("loan_date") < learn_before).alias("is_training"),
        )
    )
    return with_target_encoding(
        materialise(cases), {"member_odds": "member_id", "type_odds": "item_type"}
    )


def late_return_features() -> dict[str, Column]:
    """Return features for the late-return history of the member and item type, and for the loan period."""
    return {
        "member_odds": col("member_odds"),
        "type_odds": col("type_odds"),
        "loan_period": log1p(greatest("days_allowed", lit(0))),
        "due_before_lent": col("days_allowed") < 0,
    }


def late_return_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    learn_before: date = date(2022, 7, 1),
    policy: Policy = DEFAULT_POLICY,
    resolution: Quantisation = Quantisation(),
) -> DataFrame:
    """Predict at checkout which loans will be returned late, to target reminders.

    Trains on loans made before ``learn_before`` and scores the rest.
    """
    store = Store(spark, data_dir, store_dir)
    cases = build_late_return_cases(
        *store.read_all(LOANS, CATALOGUE), learn_before, policy.today
    )
    output_cols = ("loan_id", "was_late", "late_probability")
    return publish_predictions(
        store, "late_returns", cases, late_return_features(), output_cols, resolution
    )
