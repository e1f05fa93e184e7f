"""Match streaming checkout events to streaming return events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, make_dt_interval, when

from duedesk.operators.joins import asof_join_next, semi_join_by_time_range, union_all
from duedesk.schemas import CHECKOUTS, RETURNS
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store
from duedesk.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    open_feed_stream,
    run_stream_exactly_once,
)

MATCHES = "checkout_return_matches"

# All return events so far, retained to match checkouts that arrive after their return.
_RETURNS_SEEN = "returns_for_matching"

_CHECKOUT_COLUMNS = ("checkout_id", "item_id", "entered_at", "due_date")
_RETURN_COLUMNS = ("return_id", "item_id", "entered_at", "return_date")


def first_returns(
    checkouts: DataFrame, returns: DataFrame, within_days: int
) -> DataFrame:
    """Match each checkout to its item's first return event, if any, within ``within_days`` (inclusive bounds)."""
    deadline = col("entered_at") + make_dt_interval(days=lit(within_days))
    matched_return = when(col("next.entered_at") <= deadline, col("next"))
    return asof_join_next(
        checkouts, returns, "item_id", "entered_at", "return_id"
    ).select(
        *checkouts.columns,
        matched_return["return_id"].alias("return_id"),
        matched_return["return_date"].alias("return_date"),
        (matched_return["return_date"] > col("due_date")).alias("was_late"),
    )


def _union_feeds(checkouts: DataFrame, returns: DataFrame) -> DataFrame:
    open_checkouts = checkouts.filter(isnull("return_date")).select(*_CHECKOUT_COLUMNS)
    dated_returns = returns.filter(isnotnull("return_date")).select(*_RETURN_COLUMNS)
    return union_all([open_checkouts, dated_returns]).filter(isnotnull("item_id"))


def _filter_by_time_window(
    df: DataFrame, events: DataFrame, days_before: int = 0, days_after: int = 0
) -> DataFrame:
    tolerances = timedelta(days=days_before), timedelta(days=days_after)
    event_times = events.select("item_id", "entered_at")
    return materialise(
        semi_join_by_time_range(
            df, event_times, "item_id", ("entered_at", "entered_at"), *tolerances
        )
    )


def _match_batch(store: Store, events: DataFrame, within_days: int) -> None:
    """Match new checkouts, and rematch earlier ones whose time window contains a new return."""
    checkouts = events.filter(isnotnull("checkout_id")).select(*_CHECKOUT_COLUMNS)
    returns = events.filter(isnotnull("return_id")).select(*_RETURN_COLUMNS)
    if store.holds(MATCHES):
        to_rematch = _filter_by_time_window(
            store.read(MATCHES).select(*_CHECKOUT_COLUMNS),
            returns,
            days_after=within_days,
        )
        checkouts = union_all([checkouts, to_rematch])
        earlier_returns = _filter_by_time_window(
            store.read(_RETURNS_SEEN), checkouts, days_before=within_days
        )
        matches = first_returns(
            checkouts, union_all([returns, earlier_returns]), within_days
        )
        store.remove(MATCHES, to_rematch.select("checkout_id"))
    else:
        matches = first_returns(checkouts, returns, within_days)
    store.append(MATCHES, matches)
    store.append(_RETURNS_SEEN, returns)


def stream_checkout_return_match(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    within_days: int = 28,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match each streamed checkout to its item's first return event, within four weeks by default.

    A stream-stream range join would pair every checkout of a hot item with every return, and its
    watermark would drop late events. Instead, each batch runs an as-of join over the rows in its time range.
    """
    store = Store(spark, data_dir, store_dir)

    def process_batch(store: Store, events: DataFrame) -> None:
        _match_batch(store, events, within_days)

    stream = _union_feeds(
        open_feed_stream(store, CHECKOUTS, pace), open_feed_stream(store, RETURNS, pace)
    )
    run_stream_exactly_once(
        store, MATCHES, stream, ["checkout_id", "return_id"], process_batch, pace
    )
    if not store.holds(MATCHES):
        process_batch(store, _union_feeds(*store.read_all(CHECKOUTS, RETURNS)).limit(0))
    return store.read(MATCHES).select(
        "checkout_id", "item_id", "return_id", "return_date", "was_late"
    )
