"""Join and union helpers that extend the built-in DataFrame methods."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from duedesk.functions.columns import timestamp_ntz_literal
from duedesk.operators.running import next_value, with_running_values
from duedesk.session import shuffle_partitions, tasks_for
from duedesk.sources.scratch import materialise

_SALT_BUCKETS_PER_TASK = 8
# A key is hot if it appears at least this many times in a sample of one in ``_ROWS_PER_DRAW`` rows.
_HOT_KEY_SAMPLE_COUNT = 100
_ROWS_PER_DRAW = 1000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a summary that was just aggregated by the join key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join come directly
    from a shuffle. The summary is already partitioned by the key and would not be shuffled again, leaving
    a hot key in one task. Rebalancing the summary, the smaller side, enables the skew join optimisation.
    """
    return df.join(summary_df.hint("rebalance"), on, how)


def salted_join(
    df: DataFrame, summary_df: DataFrame, key: str, size: str, row_id: str
) -> DataFrame:
    """Join rows to their group's summary, whose ``size`` column holds the group's row count.

    AQE detects skew by compressed size, so it misses a hot key whose rows are very similar.
    This join uses the summary to identify large groups and spreads their rows across salt buckets.
    """
    summary_df = materialise(summary_df)
    total_buckets = _SALT_BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    (total_rows,) = summary_df.agg(F.sum(size)).first()
    num_buckets = ceil(col(size) / ((total_rows or 0) // total_buckets + 1))
    # Safe to broadcast: fewer than ``total_buckets`` groups can need more than one salt bucket.
    hot_keys = broadcast(
        summary_df.filter(num_buckets > 1).select(key, num_buckets.alias("_lanes"))
    )
    salt = pmod(xxhash64(row_id), coalesce("_lanes", lit(1)))
    salted_df = df.join(hot_keys, key, "left").withColumn("_lane", salt)
    replicated_df = summary_df.withColumn(
        "_lane", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [key, "_lane"]).drop("_lane", "_lanes")


def find_rows_with_duplicate_key(df: DataFrame, key: list[str]) -> DataFrame:
    """Return the rows whose non-null ``key`` occurs more than once. ``df`` must be materialised.

    Keys are counted in partitions of bounded size, regardless of input file size. Hot keys would skew a
    partition but are known duplicates, so they bypass the count. Sampling for them never affects the result.
    """
    sample_df = df.filter(pmod(xxhash64(*df.columns), lit(_ROWS_PER_DRAW)) == 0)
    hot_keys = broadcast(
        materialise(
            sample_df.groupBy(*key)
            .count()
            .filter(col("count") >= _HOT_KEY_SAMPLE_COUNT)
        )
    )
    counted_df = (
        df.join(hot_keys, key, "left_anti")
        .repartition(tasks_for(df.sparkSession, df.count()), *key)
        .withColumn("_holders", count("*").over(Window.partitionBy(*key)))
    )
    return (
        counted_df.filter(col("_holders") > 1)
        .select(df.columns)
        .unionByName(df.join(hot_keys, key, "left_semi"))
    )


def time_slot(timestamp: Column, length: timedelta) -> Column:
    """Return the index of the fixed-length time slot that contains a TIMESTAMP_NTZ value."""
    # Subtraction is independent of time zone, whereas timestamp_diff would apply the session's DST rules.
    return floor(
        (timestamp - timestamp_ntz_literal(datetime.min)).cast("bigint")
        / max(length.total_seconds(), 1)
    )


def semi_join_by_time_range(
    df: DataFrame,
    events: DataFrame,
    key: str,
    range_cols: tuple[str, str],
    before: timedelta,
    after: timedelta,
) -> DataFrame:
    """Return the distinct rows that have an event with the same ``key`` in ``[start - before, end + after]``.

    ``events`` has the key and a timestamp. Its overall time range is pushed down to the scan and the join
    is bucketed by time slot, so the cost scales with the events rather than with a hot key's full history.
    """
    start = col(range_cols[0])
    end = col(range_cols[1])
    ts = col(events.columns[1])
    min_ts, max_ts = events.agg(F.min(ts), F.max(ts)).first()
    if min_ts is None:
        return df.limit(0)
    pruned = df.filter(
        (end >= timestamp_ntz_literal(min_ts) - after)
        & (start <= timestamp_ntz_literal(max_ts) + before)
    )
    lower = start - before
    upper = end + after
    length = before + after
    slotted = pruned.withColumn(
        "_slot", explode(sequence(time_slot(lower, length), time_slot(upper, length)))
    )
    # Each range is at least one slot long, so it contains an event exactly when it overlaps a slot's [_first, _last].
    slots = events.groupBy(key, time_slot(ts, length).alias("_slot"))
    joined = join_summary(
        slotted,
        slots.agg(F.min(ts).alias("_first"), F.max(ts).alias("_last")),
        [key, "_slot"],
    )
    return (
        joined.filter((lower <= col("_last")) & (col("_first") <= upper))
        .select(df.columns)
        .distinct()
    )


def semi_join_by_key(df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` occurs in ``batch_df``. Either side may be skewed."""
    return join_summary(df, batch_df.select(key).distinct(), key, "left_semi").select(
        df.columns
    )


def join_lookups(batch_df: DataFrame, *lookup_dfs: DataFrame) -> DataFrame:
    """Left join a batch to potentially much larger lookup tables, using each one's first column as the join key.

    A plain left join cannot broadcast its left side, so even a tiny batch would shuffle whole tables.
    Each table is first filtered to the batch's keys, which Spark broadcasts if there are few enough.
    """
    joined = batch_df
    for lookup_df in lookup_dfs:
        key = lookup_df.columns[0]
        joined = join_summary(
            joined,
            lookup_df.join(batch_df.select(key).distinct(), key, "left_semi"),
            key,
        )
    return joined


def asof_join_next(
    df: DataFrame, events: DataFrame, key: str, time_col: str, tie_breaker: str
) -> DataFrame:
    """Forward as-of join: add a ``next`` struct with the key's first event at or after each row's timestamp.

    ``key`` and ``time_col`` must be non-null on both sides. Among events with the same timestamp, the
    lowest ``tie_breaker`` comes first. Both sides are unioned into one ordered sequence per key, so the
    cost is linear, whereas a range join would pair every row of a key with every event.
    """
    probes = df.select(
        key, time_col, lit(False).alias("_is_event"), struct(*df.columns).alias("_row")
    )
    candidates = events.select(
        key,
        time_col,
        lit(True).alias("_is_event"),
        col(tie_breaker).alias("_tie"),
        struct(*events.columns).alias("_event"),
    )
    # Use the row hash as a tie-breaker so that rows with the same timestamp can also be split into blocks.
    merged = union_all([probes.withColumn("_tie", xxhash64("_row")), candidates])
    matched = with_running_values(
        merged, key, [time_col, "_is_event", "_tie"], next=next_value("_event")
    )
    return matched.filter(~col("_is_event")).select("_row.*", "next")
