"""Record fines and repayments and compute their outstanding balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, when

from duedesk.functions.columns import timestamp_ntz_literal
from duedesk.functions.fines import balance
from duedesk.operators.constraints import exceeds_width, has_missing_required
from duedesk.operators.joins import join_lookups
from duedesk.plans.changes.ledger import (
    ACCEPTED,
    OutcomeLog,
    append_accepted,
    is_accepted,
)
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import FINES, LOANS, POSTINGS
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store

POSTING_LOG = OutcomeLog("posting", "posting_id")


def validate_postings(postings: DataFrame, loans: DataFrame) -> DataFrame:
    """Add each posting's ``outcome`` and its loan's ``member_id``. Overpayments and refunds are valid."""
    outcome = (
        when(has_missing_required(POSTINGS), "missing")
        .when(exceeds_width(POSTINGS), "too_long")
        .when(isnull("member_id"), "unknown_loan")
        .otherwise(ACCEPTED)
    )
    return join_lookups(postings, loans.select("loan_id", "member_id")).withColumn(
        "outcome", outcome
    )


def record_postings(store: Store, postings: DataFrame, policy: Policy) -> None:
    """Append accepted postings to the fines table. Repayments, even of 0, are timestamped with ``policy.clock``."""
    new_events = POSTING_LOG.new_calls(store, postings)
    if new_events is None:
        return
    derived_columns = {
        "outstanding_balance": when(is_accepted(), balance()),
        "date_of_repayment": when(
            is_accepted() & isnotnull("amount_repaid"),
            timestamp_ntz_literal(policy.clock),
        ),
    }
    validated = materialise(
        validate_postings(new_events, store.read(LOANS)).withColumns(derived_columns)
    )
    keyed = append_accepted(store, FINES, validated, "posting_id")
    POSTING_LOG.record(store, keyed.select("posting_id", "outcome", *FINES.columns))
    POSTING_LOG.refuse(store, validated.filter(~is_accepted()), POSTINGS.columns)


def record_repayments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Validate postings and append them to the fines table with new keys, balances and repayment timestamps."""
    store = Store(spark, data_dir, store_dir)
    record_postings(store, store.read(POSTINGS), policy)
    store.publish()
    return store.read(POSTING_LOG.outcomes)


def outstanding_balances(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Recompute the outstanding balance of every fine. Fines on the same loan are not netted against each other."""
    store = Store(spark, data_dir, store_dir)
    store.replace(FINES, store.read(FINES).withColumn("outstanding_balance", balance()))
    store.publish()
    return store.read(FINES).select(
        "fine_id", "loan_id", "fine_owed", "amount_repaid", "outstanding_balance"
    )
