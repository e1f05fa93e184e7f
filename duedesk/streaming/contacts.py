"""Maintain a member contact list from the stream of updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, isnull, lit, struct, when

from duedesk.plans.changes.deletions import get_delete_events
from duedesk.plans.changes.member_updates import (
    DETAIL_COLUMNS,
    get_latest_updates,
    get_update_events,
)
from duedesk.schemas import KEY, MEMBER_CHANGES, MEMBERS
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store
from duedesk.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    open_feed_stream,
    run_stream,
)

CONTACT_LIST = "contact_list"


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Return one row per changed member, with the latest valid ``update`` struct and a ``deleted`` flag."""
    updates = get_latest_updates(
        get_update_events(changes).filter(isnotnull("last_name"))
    )
    deletes = (
        get_delete_events(changes)
        .select("member_id")
        .distinct()
        .withColumn("deleted", lit(True))
    )
    update_structs = updates.select(
        "member_id", struct("change_id", *DETAIL_COLUMNS).alias("update")
    )
    return update_structs.join(deletes, "member_id", "full")


def merge_changes(contacts: DataFrame, net_changes: DataFrame) -> DataFrame:
    """Return the contacts matched by ``net_changes`` with updates applied, excluding deleted members.

    An update never inserts a member or overwrites a newer update. The merge is therefore idempotent
    and order-independent, and the stream needs no state besides the contact list.
    """
    is_newer = isnotnull("update") & (
        isnull("last_change_id") | (col("update.change_id") > col("last_change_id"))
    )
    details = {
        name: when(is_newer, col("update")[name]).otherwise(col(name))
        for name in DETAIL_COLUMNS
    }
    return (
        contacts.join(net_changes.filter(isnull("deleted")), "member_id")
        .withColumns(
            {
                **details,
                "last_change_id": greatest("last_change_id", "update.change_id"),
            }
        )
        .select(contacts.columns)
    )


def _read_contact_list(store: Store) -> DataFrame:
    """Read the contact list, initialising it from the members table on first use."""
    if not store.holds(CONTACT_LIST):
        null_change_id = lit(None).cast(KEY).alias("last_change_id")
        store.replace(
            CONTACT_LIST,
            store.read(MEMBERS).select(
                "member_id", *DETAIL_COLUMNS, "email_address", null_change_id
            ),
        )
    return store.read(CONTACT_LIST)


def _merge_batch(store: Store, changes: DataFrame) -> None:
    net_changes = materialise(compute_net_changes(changes), store.spark)
    merged = merge_changes(_read_contact_list(store), net_changes)
    store.remove(CONTACT_LIST, net_changes.select("member_id"))
    store.append(CONTACT_LIST, merged)


def stream_member_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a member contact list from a stream of updates and deletes."""
    store = Store(spark, data_dir, store_dir)
    run_stream(
        store,
        CONTACT_LIST,
        open_feed_stream(store, MEMBER_CHANGES, pace),
        _merge_batch,
        pace,
    )
    return _read_contact_list(store)
