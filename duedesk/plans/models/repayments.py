"""Predict which fines will be repaid in full, from the fine amount and the member's repayment history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, log1p

from duedesk.functions.fines import balance
from duedesk.plans.models.classifier import (
    Quantisation,
    publish_predictions,
    with_target_encoding,
)
from duedesk.schemas import FINES, LOANS
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store


def build_repayment_cases(
    fines: DataFrame, loans: DataFrame, learn_before: date
) -> DataFrame:
    """Build labelled cases from fines that have a matching loan, with a target encoding for the member."""
    cases = fines.join(loans, "loan_id").select(
        "fine_id",
        "member_id",
        "fine_owed",
        (balance() <= 0).alias("label"),
        (col("loan_date") < learn_before).alias("is_training"),
    )
    return with_target_encoding(materialise(cases), {"member_odds": "member_id"})


def repayment_features() -> dict[str, Column]:
    """Return features for the member's repayment history and the fine amount."""
    return {
        "member_odds": col("member_odds"),
        "size": log1p(greatest("fine_owed", lit(0))),
        "nothing_to_pay": col("fine_owed") <= 0,
    }


def fine_repayment_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    learn_before: date = date(2022, 7, 1),
    resolution: Quantisation = Quantisation(),
) -> DataFrame:
    """Predict which fines will be repaid in full, to target debt collection.

    Trains on fines for loans made before ``learn_before`` and scores the rest.
    """
    store = Store(spark, data_dir, store_dir)
    cases = build_repayment_cases(*store.read_all(FINES, LOANS), learn_before)
    output_cols = ("fine_id", "was_settled", "settle_probability")
    return publish_predictions(
        store, "fine_settlements", cases, repayment_features(), output_cols, resolution
    )
