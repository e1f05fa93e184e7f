"""Record loans and populate their overdue columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit, when

from duedesk.functions.fines import overdue_columns
from duedesk.operators.constraints import has_missing_required
from duedesk.operators.joins import join_lookups
from duedesk.plans.changes.ledger import (
    ACCEPTED,
    OutcomeLog,
    append_accepted,
    is_accepted,
)
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import CATALOGUE, CHECKOUTS, LOANS, MEMBERS
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store

CHECKOUT_LOG = OutcomeLog("checkout", "checkout_id")


def validate_checkouts(
    checkouts: DataFrame, members: DataFrame, catalogue: DataFrame, policy: Policy
) -> DataFrame:
    """Add each checkout's ``outcome`` and, if it is accepted, its overdue columns.

    A checkout is rejected only for a missing required value or an unknown foreign key. Item status,
    membership expiry and date order are not checked: the loan has already happened, and the audits
    report these issues.
    """
    outcome = (
        when(has_missing_required(CHECKOUTS), "missing")
        .when(isnull("member_known"), "unknown_member")
        .when(isnull("item_known"), "unknown_item")
        .otherwise(ACCEPTED)
    )
    member_lookup = members.select("member_id", lit(True).alias("member_known"))
    item_lookup = catalogue.select("item_id", lit(True).alias("item_known"))
    return (
        join_lookups(checkouts, member_lookup, item_lookup)
        .select(*checkouts.columns, outcome.alias("outcome"))
        .withColumns(
            {
                name: when(is_accepted(), value)
                for name, value in overdue_columns(policy).items()
            }
        )
    )


def record_checkouts(store: Store, checkouts: DataFrame, policy: Policy) -> None:
    """Append accepted checkouts to the loans table. Item status is not updated."""
    requests = CHECKOUT_LOG.new_calls(store, checkouts)
    if requests is None:
        return
    validated = materialise(
        validate_checkouts(requests, *store.read_all(MEMBERS, CATALOGUE), policy)
    )
    keyed = append_accepted(store, LOANS, validated, "checkout_id")
    CHECKOUT_LOG.record(store, keyed.select("checkout_id", "outcome", *LOANS.columns))
    CHECKOUT_LOG.refuse(store, validated.filter(~is_accepted()), CHECKOUTS.columns)


def record_loans(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Validate checkouts and append them to the loans table with new keys and populated overdue columns."""
    store = Store(spark, data_dir, store_dir)
    record_checkouts(store, store.read(CHECKOUTS), policy)
    store.publish()
    return store.read(CHECKOUT_LOG.outcomes)


def assess_loans(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute and store the overdue days and overdue amount of every loan."""
    store = Store(spark, data_dir, store_dir)
    store.replace(LOANS, store.read(LOANS).withColumns(overdue_columns(policy)))
    store.publish()
    return store.read(LOANS)
