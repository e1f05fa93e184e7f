"""Run the batch handlers for desk events on each micro-batch of a stream.

The handlers record processed events in an outcome log in the store. This makes them idempotent under
duplicate events and replayed batches, and lets streaming and batch jobs alternate on one store. New keys
are assigned in event id order within a batch, and batches run in file arrival order. Return events
take effect in id order across batches too.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull

from duedesk.functions.columns import zero_if_null
from duedesk.plans.changes.checkouts import CHECKOUT_LOG, record_checkouts
from duedesk.plans.changes.deletions import (
    DELETION_LOG,
    archive_members,
    read_archive_with_change_ids,
)
from duedesk.plans.changes.ledger import OutcomeLog, is_accepted
from duedesk.plans.changes.registration import (
    REGISTRATION_LOG,
    register_applicants,
    get_registered_credentials,
)
from duedesk.plans.changes.returns import RETURN_LOG, return_items
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import (
    APPLICATIONS,
    CATALOGUE,
    CHECKOUTS,
    LOANS,
    MEMBER_CHANGES,
    RETURNS,
    Table,
)
from duedesk.sources.store import Store
from duedesk.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    BatchHandler,
    open_feed_stream,
    run_stream,
)


def _consume_feed(
    store: Store,
    feed: Table,
    outcome_log: OutcomeLog,
    handler: BatchHandler,
    pace: TriggerConfig,
) -> None:
    run_stream(
        store, outcome_log.name, open_feed_stream(store, feed, pace), handler, pace
    )
    if not store.holds(outcome_log.outcomes):
        # No files have arrived yet. An empty batch initialises the outcome log that the result is read from.
        handler(store, store.read(feed).limit(0))
        store.publish()


def stream_member_registrations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Register applicants as they arrive, keeping emails unique and keys consecutive across restarts."""
    store = Store(spark, data_dir, store_dir)
    _consume_feed(store, APPLICATIONS, REGISTRATION_LOG, register_applicants, pace)
    return get_registered_credentials(store).select(
        "application_id", "member_id", "email_address", "salt", "password_hash"
    )


def stream_checkout_intake(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate checkouts as they arrive and append each to the loans table exactly once.

    The policy's as-of time is fixed while the stream runs; ``assess_loans`` refreshes the overdue columns.
    """
    store = Store(spark, data_dir, store_dir)
    _consume_feed(
        store, CHECKOUTS, CHECKOUT_LOG, partial(record_checkouts, policy=policy), pace
    )
    return store.read(CHECKOUT_LOG.outcomes).filter(is_accepted()).drop("outcome")


def stream_member_archive(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the archive as member deletions arrive, resuming across restarts."""
    store = Store(spark, data_dir, store_dir)
    _consume_feed(store, MEMBER_CHANGES, DELETION_LOG, archive_members, pace)
    return read_archive_with_change_ids(store).filter(isnotnull("change_id"))


def stream_item_returns(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update loans and item status as return events arrive, committing both in the same version."""
    store = Store(spark, data_dir, store_dir)
    _consume_feed(
        store, RETURNS, RETURN_LOG, partial(return_items, policy=policy), pace
    )

    outcomes, loans, catalogue = store.read_all(RETURN_LOG.outcomes, LOANS, CATALOGUE)
    event_counts = outcomes.groupBy("item_id").agg(count("*").alias("calls"))
    loan_stats = loans.groupBy("item_id").agg(
        count("*").alias("loans_updated"), F.max("return_date").alias("return_date")
    )
    return (
        event_counts.join(loan_stats, "item_id", "left")
        .withColumns(zero_if_null("loans_updated"))
        .join(catalogue.select("item_id", "current_status"), "item_id")
    )
