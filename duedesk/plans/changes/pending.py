"""Nightly batch job that applies all pending desk events to the five tables as a single version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct

from duedesk.operators.joins import union_all
from duedesk.plans.changes.catalogue import load_new_items
from duedesk.plans.changes.checkouts import record_checkouts
from duedesk.plans.changes.deletions import archive_members, cascade_archived_members
from duedesk.plans.changes.ledger import is_accepted
from duedesk.plans.changes.member_updates import UPDATE_LOG, update_members
from duedesk.plans.changes.postings import record_postings
from duedesk.plans.changes.registration import register_applicants
from duedesk.plans.changes.returns import RELEASED_ITEMS, RETURNED_LOANS, return_items
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import (
    APPLICATIONS,
    CATALOGUE,
    CHECKOUTS,
    INTAKE,
    KEY,
    LOANS,
    MEMBER_CHANGES,
    MEMBERS,
    POSTINGS,
    RETURNS,
    STORED_TABLES,
    Table,
)
from duedesk.session import run_concurrently
from duedesk.sources.store import Store


def stage_pending_events(store: Store, policy: Policy) -> None:
    """Stage all pending events in dependency order, with each step reading the output of earlier steps.

    Parent tables load before child tables so that a new member can borrow a new item. Deletes run
    last so that they also cascade to loans and fines added in this run. Steps run concurrently only
    if neither writes to a table the other uses, so all steps that use loans run sequentially.
    """
    intake, applications, changes, checkouts, postings, returns = store.read_all(
        INTAKE, APPLICATIONS, MEMBER_CHANGES, CHECKOUTS, POSTINGS, RETURNS
    )

    def stage_member_events() -> None:
        register_applicants(store, applications)
        update_members(store, changes)

    def stage_circulation_events() -> None:
        record_checkouts(store, checkouts, policy)
        record_postings(store, postings, policy)
        return_items(store, returns, policy)

    spark = store.spark
    run_concurrently(spark, lambda: load_new_items(store, intake), stage_member_events)
    run_concurrently(
        spark, stage_circulation_events, lambda: archive_members(store, changes)
    )
    cascade_archived_members(store)


def get_updated_keys(store: Store) -> dict[Table, DataFrame]:
    """Map each table that is updated in place to a DataFrame containing the keys of its updated rows."""
    updates, loans, items = store.read_all(
        UPDATE_LOG.outcomes, RETURNED_LOANS, RELEASED_ITEMS
    )
    return {MEMBERS: updates.filter(is_accepted()), LOANS: loans, CATALOGUE: items}


def count_differences(
    before: DataFrame, after: DataFrame, table: Table, updated_keys: DataFrame | None
) -> DataFrame:
    """Return a one-row diff summary of two table snapshots without joining them in full.

    New keys are greater than all existing keys, which gives the added count and, from it, the removed
    count. Only rows in ``updated_keys`` are compared, and changes to derived columns are ignored.
    """
    before_stats = before.agg(
        struct(count("*").alias("rows"), F.max(table.key).alias("last_key"))
    ).scalar()
    changed_count = lit(0).cast(KEY)
    if updated_keys:
        values = struct(*table.input_columns[1:]).alias("values")
        old_rows, new_rows = (
            df.join(updated_keys, table.key, "left_semi").select(table.key, values)
            for df in (before, after)
        )
        changed_count = (
            old_rows.join(new_rows, table.key)
            .agg(count_if(old_rows["values"] != new_rows["values"]))
            .scalar()
        )
    retained_count = count_if(col(table.key) <= before_stats["last_key"])
    return after.agg(
        count("*").alias("rows_after"), retained_count.alias("surviving")
    ).select(
        lit(table.name).alias("table_name"),
        before_stats["rows"].alias("rows_before"),
        (col("rows_after") - col("surviving")).alias("rows_added"),
        (before_stats["rows"] - col("surviving")).alias("rows_removed"),
        changed_count.alias("rows_changed"),
        "rows_after",
    )


def apply_pending_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply all pending desk feeds to the five stored tables and publish one consistent new version.

    The job is atomic and idempotent: an interrupted run publishes nothing, and a rerun skips events
    that were already processed. Returns a diff summary of each exported table against the published one.
    """
    store = Store(spark, data_dir, store_dir)
    stage_pending_events(store, policy)
    store.publish()
    updated_keys = get_updated_keys(store)
    return union_all(
        count_differences(
            store.exported(table), store.read(table), table, updated_keys.get(table)
        ).withColumn("last_key", lit(store.last_key(table)).cast(KEY))
        for table in STORED_TABLES
    )
