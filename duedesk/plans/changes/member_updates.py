"""Apply updates to members' last names and phone numbers, and track their version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from duedesk.functions.columns import zero_if_null
from duedesk.operators.constraints import truncate_to_widths
from duedesk.operators.joins import join_lookups, semi_join_by_key, union_all
from duedesk.operators.running import (
    next_value,
    previous_value,
    running_total,
    with_running_values,
)
from duedesk.plans.changes.ledger import ACCEPTED, OutcomeLog, is_accepted
from duedesk.schemas import INT, MEMBER_CHANGES, MEMBERS
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store

UPDATE_LOG = OutcomeLog("member_update", "change_id")

DETAIL_HISTORY = "member_detail_history"
# All valid updates processed for the history. No-op updates are kept: a late-arriving update can make them relevant.
_DETAIL_HISTORY_LOG = OutcomeLog("member_detail", "change_id")

DETAIL_COLUMNS = ("last_name", "telephone_number")


def get_update_events(changes: DataFrame) -> DataFrame:
    """Return the events whose ``change_kind`` is exactly 'update'."""
    return changes.filter(col("change_kind") == "update")


def validate_updates(updates: DataFrame, members: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each update. The phone number is nullable; the last name is required."""
    existing_members = members.select("member_id", lit(True).alias("known"))
    outcome = (
        when(isnull("member_id") | isnull("last_name"), "missing")
        .when(isnull("known"), "unknown_member")
        .otherwise(ACCEPTED)
    )
    return join_lookups(updates, existing_members).select(
        *updates.columns, outcome.alias("outcome")
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest (member_id, change_id, last_name, telephone_number) per member, truncated to column widths."""
    latest = updates.groupBy("member_id").agg(
        max_by(struct("change_id", *DETAIL_COLUMNS), "change_id").alias("last")
    )
    return truncate_to_widths(latest.select("member_id", "last.*"), MEMBER_CHANGES)


def update_members(store: Store, changes: DataFrame) -> None:
    """Upsert both detail columns from each member's valid update with the highest ID, regardless of arrival order."""
    new_events = UPDATE_LOG.new_calls(store, get_update_events(changes))
    if new_events is None:
        return
    members = store.read(MEMBERS)
    validated = materialise(validate_updates(new_events, members))
    latest_updates = UPDATE_LOG.not_overtaken(
        store,
        get_latest_updates(validated.filter(is_accepted())),
        "member_id",
        is_accepted(),
    )
    updated = members.drop(*DETAIL_COLUMNS).join(latest_updates, "member_id")
    store.upsert(MEMBERS, materialise(updated), "member_id")
    UPDATE_LOG.record(store, validated.select("change_id", "outcome", "member_id"))
    UPDATE_LOG.refuse(store, validated.filter(~is_accepted()), MEMBER_CHANGES.columns)


def build_detail_versions(members: DataFrame, updates: DataFrame) -> DataFrame:
    """Build one SCD Type 2 row per version of each member's details, skipping no-op updates."""
    # The initial version has a null change_id, which sorts before every update.
    states = union_all([members.select("member_id", *DETAIL_COLUMNS), updates])
    details = struct(*DETAIL_COLUMNS)
    with_previous = with_running_values(
        materialise(states), "member_id", ["change_id"], before=previous_value(details)
    )
    versions = materialise(
        with_previous.filter(~details.eqNullSafe(col("before"))).drop("before")
    )
    numbered = with_running_values(
        versions,
        "member_id",
        ["change_id"],
        version_number=running_total(lit(1)),
        valid_to=next_value("valid_from"),
    )
    return numbered.select(
        "member_id",
        col("version_number").cast(INT),
        *DETAIL_COLUMNS,
        "change_id",
        "valid_from",
        "valid_to",
    )


def update_detail_history(store: Store, members: DataFrame, changes: DataFrame) -> None:
    """Initialise the history for new members and recompute it for members with unprocessed updates."""

    def prepare_updates(updates: DataFrame, known_members: DataFrame) -> DataFrame:
        updates = truncate_to_widths(
            updates.join(known_members, "member_id", "left_semi"), MEMBER_CHANGES
        )
        return materialise(
            updates.select(
                "member_id",
                *DETAIL_COLUMNS,
                "change_id",
                col("received_at").alias("valid_from"),
            )
        )

    new_events = _DETAIL_HISTORY_LOG.new_calls(
        store, get_update_events(changes).filter(isnotnull("last_name"))
    )
    if store.holds(_DETAIL_HISTORY_LOG.outcomes):
        initial_versions = store.read(DETAIL_HISTORY).filter(col("version_number") == 1)
        new_members = members.join(initial_versions, "member_id", "left_anti")
        updates = prepare_updates(
            new_events or changes.limit(0), union_all([initial_versions, members])
        )
        prior_updates = semi_join_by_key(
            store.read(_DETAIL_HISTORY_LOG.outcomes), updates, "member_id"
        )
        baseline = union_all(
            [semi_join_by_key(initial_versions, updates, "member_id"), new_members]
        )
        versions = build_detail_versions(baseline, union_all([prior_updates, updates]))
        store.remove(DETAIL_HISTORY, updates.select("member_id").distinct())
        store.append(DETAIL_HISTORY, versions)
    else:
        updates = prepare_updates(new_events, members)
        store.replace(DETAIL_HISTORY, build_detail_versions(members, updates))
    _DETAIL_HISTORY_LOG.record(store, updates)


def update_member_details(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Overwrite members' last names and phone numbers from the update feed."""
    store = Store(spark, data_dir, store_dir)
    update_members(store, store.read(MEMBER_CHANGES))
    store.publish()
    update_stats = (
        store.read(UPDATE_LOG.outcomes)
        .filter(is_accepted())
        .groupBy("member_id")
        .agg(
            count("*").alias("updates_applied"),
            F.max("change_id").alias("last_change_id"),
        )
    )
    members = store.read(MEMBERS).select("member_id", *DETAIL_COLUMNS)
    return members.join(update_stats, "member_id", "left").withColumns(
        zero_if_null("updates_applied")
    )


def member_detail_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history of each member's last name and phone number.

    A member's history starts from the first export that contains them, so it does not depend on whether
    the updates have been applied to the store. Later exports and late-arriving updates extend it.
    """
    store = Store(spark, data_dir, store_dir)
    update_detail_history(store, store.exported(MEMBERS), store.read(MEMBER_CHANGES))
    store.publish()
    return store.read(DETAIL_HISTORY)
