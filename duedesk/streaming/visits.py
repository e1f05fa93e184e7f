"""Gap-based sessionisation of each member's checkouts into desk visits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, make_dt_interval, when

from duedesk.operators.joins import semi_join_by_time_range, time_slot, union_all
from duedesk.schemas import CHECKOUTS
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store
from duedesk.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    open_feed_stream,
    run_stream_exactly_once,
)

DESK_VISITS = "desk_visits"


def build_visit_fragments(checkouts: DataFrame, gap_minutes: int) -> DataFrame:
    """Pre-aggregate checkouts by member and gap-sized time bucket; each group belongs to a single visit.

    This yields at most one row per member and bucket, regardless of the number of checkouts.
    """
    time_bucket = time_slot(col("entered_at"), timedelta(minutes=gap_minutes))
    fragments = checkouts.groupBy("member_id", time_bucket.alias("slot")).agg(
        F.min("entered_at").alias("visit_start"),
        F.max("entered_at").alias("visit_end"),
        count("*").alias("checkout_count"),
    )
    return fragments.drop("slot")


def merge_visits(fragments: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge each member's visits and fragments that are at most ``gap_minutes`` apart."""
    member_window = Window.partitionBy("member_id").orderBy("visit_start", "visit_end")
    previous_end = F.max("visit_end").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = col("visit_start") <= previous_end + make_dt_interval(
        mins=lit(gap_minutes)
    )
    return (
        fragments.withColumn("opens", when(is_same_visit, 0).otherwise(1))
        .withColumn("visit", F.sum("opens").over(member_window))
        .groupBy("member_id", "visit")
        .agg(
            F.min("visit_start").alias("visit_start"),
            F.max("visit_end").alias("visit_end"),
            F.sum("checkout_count").alias("checkout_count"),
        )
        .drop("visit")
    )


def stream_desk_visits(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    gap_minutes: int = 30,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionise the checkout stream into desk visits per member. A late checkout may merge two visits."""
    store = Store(spark, data_dir, store_dir)
    stream = (
        open_feed_stream(store, CHECKOUTS, pace)
        .select("checkout_id", "member_id", "entered_at")
        .dropna()
    )

    def update_visits(store: Store, checkouts: DataFrame) -> None:
        visit_dfs = [build_visit_fragments(checkouts, gap_minutes)]
        if store.holds(DESK_VISITS):
            gap = timedelta(minutes=gap_minutes)
            event_times = checkouts.select("member_id", "entered_at")
            range_cols = "visit_start", "visit_end"
            affected_visits = semi_join_by_time_range(
                store.read(DESK_VISITS), event_times, "member_id", range_cols, gap, gap
            )
            visit_dfs.append(materialise(affected_visits))
            store.remove(DESK_VISITS, visit_dfs[-1].select("member_id", "visit_start"))
        store.append(DESK_VISITS, merge_visits(union_all(visit_dfs), gap_minutes))

    run_stream_exactly_once(
        store, DESK_VISITS, stream, ["checkout_id"], update_visits, pace
    )
    if not store.holds(DESK_VISITS):
        return build_visit_fragments(store.read(CHECKOUTS).limit(0), gap_minutes)
    return store.read(DESK_VISITS)
