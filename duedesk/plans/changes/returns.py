"""Apply return events to an item's loans and to its catalogue status.

A return event references an item, not a loan, and sets the return date on every loan of that item. To
check items in without overwriting earlier loans, use ``close_open_loans`` instead.

Events are ordered by id, regardless of arrival order. A late event, one that arrives after a higher id
for the same item, updates no dates. It is inserted into the existing event sequence and the affected
releases are re-evaluated, which may also revert a release.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from duedesk.functions.fines import is_open, overdue_columns
from duedesk.functions.status import AVAILABLE, ON_LOAN, OVERDUE, has_status
from duedesk.operators.joins import asof_join_next, semi_join_by_key
from duedesk.operators.running import previous_value, with_running_values
from duedesk.plans.changes.ledger import OutcomeLog
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import CATALOGUE, LOANS, RETURNS
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store

RETURN_LOG = OutcomeLog("return", "return_id")

# The after image of each loan affected by a run, with its old_return_date.
RETURNED_LOANS = "returned_loans"
# The ``find_release_candidates`` output of all runs, and the items made available, with their old_status.
RELEASES = "item_releases"
RELEASED_ITEMS = "released_items"

# Runs are numbered. These watermarks track the last run applied to the loans and to the items, respectively.
_RECORDED_RUNS_WATERMARK = "return_runs_recorded"
_RELEASED_RUNS_WATERMARK = "return_runs_released"
_ITEM_RUN_KEYS = ["item_id", "run"]


def get_latest_returns(events: DataFrame) -> DataFrame:
    """Return (item_id, return_id, new_date) for each item's latest event, which supersedes all earlier ones."""
    return (
        events.filter(isnotnull("item_id"))
        .groupBy("item_id")
        .agg(
            F.max("return_id").alias("return_id"),
            max_by("return_date", "return_id").alias("new_date"),
        )
    )


def get_affected_loans(loans: DataFrame, latest_returns: DataFrame) -> DataFrame:
    """Return the loans of returned items with their new date, their ``old_return_date`` and the event id."""
    renamed = loans.withColumnRenamed("return_date", "old_return_date")
    affected = renamed.join(
        latest_returns.withColumnRenamed("new_date", "return_date"), "item_id"
    )
    return affected.select(*loans.columns, "old_return_date", "return_id")


def find_release_candidates(
    events: DataFrame, affected: DataFrame, cutoff: date
) -> DataFrame:
    """Return (item_id, run, changed_a_date) where an event gave an item's loans a new date after the cutoff.

    ``changed_a_date`` is false if those events only closed open loans. Both inputs need a ``run`` column.

    Events do not need to be replayed against loans. After an event, all loans of the item have its date,
    so each event is compared with the previous one. The first event of a run is compared with the loans'
    min and max dates, since it differs from some loan if and only if it differs from one of those.
    """
    old_dates = affected.groupBy("item_id", "run").agg(
        F.min("old_return_date").alias("earliest"),
        F.max("old_return_date").alias("latest"),
        bool_or(isnull("old_return_date")).alias("any_open"),
    )
    ordered_events = with_running_values(
        events.filter(isnotnull("item_id")),
        "item_id",
        ["return_id"],
        before=previous_value(struct("run", "return_date")),
    )
    new_date = col("return_date")
    prev_date = col("before.return_date")
    has_prev_in_run = col("before.run").eqNullSafe(col("run"))
    event_summary = (
        ordered_events.filter(new_date > cutoff)
        .groupBy("item_id", "run")
        .agg(
            F.max(when(~has_prev_in_run, new_date)).alias("first_date"),
            bool_or(has_prev_in_run & (new_date != prev_date)).alias(
                "later_call_changes"
            ),
            bool_or(has_prev_in_run & prev_date.isNull()).alias("later_call_closes"),
        )
    )
    first_date = col("first_date")
    changes_date = (
        col("later_call_changes")
        | (first_date != col("earliest"))
        | (first_date != col("latest"))
    )
    closes_loan = col("later_call_closes") | (first_date.isNotNull() & col("any_open"))
    return (
        event_summary.join(old_dates, ["item_id", "run"])
        .filter(changes_date | closes_loan)
        .select("item_id", "run", changes_date.eqNullSafe(True).alias("changed_a_date"))
    )


def record_return_events(store: Store, returns: DataFrame) -> None:
    """Update the return dates on the returned items' loans, and store those loans' before and after images."""
    events = RETURN_LOG.new_calls(
        store, returns.select("return_id", "item_id", "return_date")
    )
    if events is None:
        return
    events = materialise(events, store.spark)
    run = store.progress[_RECORDED_RUNS_WATERMARK] = (
        store.progress.get(_RECORDED_RUNS_WATERMARK, 0) + 1
    )
    latest_returns = materialise(
        RETURN_LOG.not_overtaken(store, get_latest_returns(events), "item_id")
    )
    affected = materialise(get_affected_loans(store.read(LOANS), latest_returns))
    store.remove(LOANS, latest_returns.select("item_id"))
    store.append(LOANS, affected)
    store.append(RETURNED_LOANS, affected.withColumn("run", lit(run)))
    RETURN_LOG.record(store, _with_runs(store, events, run))


def _with_runs(store: Store, events: DataFrame, run: int) -> DataFrame:
    """Add each event's arrival run (``arrived``) and logical ``run``: that of its item's next logged event, if any."""
    events = events.withColumns({"arrived": lit(run), "run": lit(run)})
    if not store.holds(RETURN_LOG.outcomes):
        return events
    min_id = events.agg(F.min("return_id")).first()[0]
    later = semi_join_by_key(
        store.read(RETURN_LOG.outcomes).filter(col("return_id") > min_id),
        events,
        "item_id",
    )
    later = materialise(later)
    if later.isEmpty():
        return events
    assigned = asof_join_next(
        events.filter(isnotnull("item_id")), later, "item_id", "return_id", "run"
    )
    assigned = assigned.withColumn("run", coalesce("next.run", "run")).drop("next")
    return assigned.unionByName(events.filter(isnull("item_id")))


def release_items(store: Store, policy: Policy) -> None:
    """Release items for unprocessed events, re-evaluating only the (item, run) pairs those events belong to."""
    watermark = store.progress.get(_RELEASED_RUNS_WATERMARK, 0)
    last_run = store.progress[_RECORDED_RUNS_WATERMARK]
    if watermark == last_run:
        return
    events, affected, catalogue = store.read_all(
        RETURN_LOG.outcomes, RETURNED_LOANS, CATALOGUE
    )
    eligible = col("changed_a_date") | policy.release_on_first_return
    if watermark:
        stale_keys = materialise(
            events.filter(col("arrived") > watermark).select(*_ITEM_RUN_KEYS).distinct()
        )
        recent = col("run") >= stale_keys.agg(F.min("run")).first()[0]
        events, affected = (
            df.filter(recent).join(stale_keys, _ITEM_RUN_KEYS, "left_semi")
            for df in (events, affected)
        )
        applied = store.read(RELEASES).filter(recent & eligible)
        store.remove(RELEASES, stale_keys)
    releases = materialise(
        find_release_candidates(events, affected, policy.release_cutoff)
    )
    store.append(RELEASES, releases)

    new = releases.join(applied, _ITEM_RUN_KEYS, "left_anti") if watermark else releases
    items = materialise(
        catalogue.filter(has_status(ON_LOAN, OVERDUE)).join(
            new.filter(eligible), "item_id", "left_semi"
        )
    )
    if watermark:
        _revert_releases(
            store,
            applied.join(stale_keys, _ITEM_RUN_KEYS, "left_semi"),
            store.read(RELEASES).filter(eligible),
        )
    store.upsert(
        CATALOGUE, items.withColumn("current_status", lit(AVAILABLE)), "item_id"
    )
    store.upsert(
        RELEASED_ITEMS,
        items.select("item_id", col("current_status").alias("old_status")),
        "item_id",
    )
    store.progress[_RELEASED_RUNS_WATERMARK] = last_run


def _revert_releases(
    store: Store, candidates: DataFrame, valid_releases: DataFrame
) -> None:
    """Restore the old status of candidate items with no valid release, unless their status has since changed."""
    ids_to_revert = materialise(
        candidates.select("item_id").join(valid_releases, "item_id", "left_anti")
    )
    if ids_to_revert.isEmpty():
        return
    statuses = store.read(RELEASED_ITEMS).join(ids_to_revert, "item_id", "left_semi")
    items = (
        store.read(CATALOGUE)
        .filter(col("current_status") == AVAILABLE)
        .join(statuses, "item_id")
    )
    store.upsert(
        CATALOGUE,
        materialise(items.withColumn("current_status", col("old_status"))),
        "item_id",
    )
    store.remove(RELEASED_ITEMS, ids_to_revert)


def return_items(store: Store, returns: DataFrame, policy: Policy) -> None:
    """Apply return events to both the loans and the items."""
    record_return_events(store, returns)
    release_items(store, policy)


def closed_loans(loans: DataFrame, returns: DataFrame, policy: Policy) -> DataFrame:
    """Close each open loan with its item's earliest return on or after the loan date, and compute its fine.

    ``return_id`` identifies the closing event. Both it and the return date are null if the loan stays open.
    """
    events = (
        returns.dropna(subset=["item_id", "return_date"])
        .groupBy("item_id", col("return_date").alias("day"))
        .agg(F.min("return_id").alias("return_id"))
    )
    open_loans = loans.filter(is_open()).withColumn("day", col("loan_date"))
    return (
        asof_join_next(open_loans, events, "item_id", "day", "return_id")
        .withColumns(
            {"return_id": col("next.return_id"), "return_date": col("next.day")}
        )
        .withColumns(overdue_columns(policy))
        .drop("day", "next")
    )


def record_returns(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply return events to the loans, and report every loan's original and current return date."""
    store = Store(spark, data_dir, store_dir)
    record_return_events(store, store.read(RETURNS))
    store.publish()
    loan_changes = (
        store.read(RETURNED_LOANS)
        .groupBy("loan_id")
        .agg(
            min_by("old_return_date", "run").alias("first_date"),
            F.max("return_id").alias("return_id"),
        )
    )
    old_date = when(isnull("return_id"), col("return_date")).otherwise(
        col("first_date")
    )
    loans = store.read(LOANS).join(loan_changes, "loan_id", "left")
    return loans.select(
        "loan_id",
        "item_id",
        old_date.alias("old_return_date"),
        "return_date",
        "return_id",
    )


def release_returned_items(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Apply return events, and mark an item Available when an event changes its loans' return date.

    The result shows every item's status with and without counting first returns; the policy determines
    which of the two is stored.
    """
    store = Store(spark, data_dir, store_dir)
    return_items(store, store.read(RETURNS), policy)
    store.publish()

    def derive_status(is_released: Column) -> Column:
        return when(is_released & has_status(ON_LOAN, OVERDUE), AVAILABLE).otherwise(
            col("current_status")
        )

    releases = (
        store.read(RELEASES)
        .groupBy("item_id")
        .agg(bool_or("changed_a_date").alias("changed_a_date"))
    )
    items = (
        store.read(CATALOGUE)
        .join(store.read(RELEASED_ITEMS), "item_id", "left")
        .join(releases, "item_id", "left")
    )
    return items.withColumn(
        "current_status", coalesce("old_status", "current_status")
    ).select(
        "item_id",
        col("current_status").alias("old_status"),
        derive_status(col("changed_a_date")).alias("new_status"),
        derive_status(isnotnull("changed_a_date")).alias("status_with_first_returns"),
    )


def close_open_loans(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Check items in without overwriting history: close only open loans, and compute their fines."""
    store = Store(spark, data_dir, store_dir)
    closed = materialise(closed_loans(*store.read_all(LOANS, RETURNS), policy))
    store.upsert(LOANS, closed, "loan_id")
    store.publish()
    return closed.select(
        "loan_id",
        "item_id",
        "return_id",
        "return_date",
        "overdue_days",
        "overdue_amount",
    )
