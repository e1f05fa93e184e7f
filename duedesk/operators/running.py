"""Running totals and previous/next values per group, including groups too large for one task."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from duedesk.functions.columns import ColumnOrName, as_column, zero_if_null
from duedesk.operators.blocks import (
    BLOCK_COLUMN,
    BLOCKS_PER_TASK,
    sample_split_points,
    with_block_id,
)


@dataclass(frozen=True)
class RunningValue:
    """A running aggregate over a group's rows; see ``running_total``, ``previous_value`` and ``next_value``."""

    value: Column
    is_total: bool = False
    backwards: bool = False

    def along(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Return a window expression that accumulates ``value`` up to, but excluding, the current row."""
        direction = desc if self.backwards else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return (F.sum(value) if self.is_total else last(value, ignorenulls=True)).over(
            preceding
        )

    def summary(self, order_by: Sequence[str]) -> Column:
        """Return the per-block aggregate that is carried over to the next block."""
        if self.is_total:
            return F.sum(self.value)
        sort_key = when(self.value.isNotNull(), struct(*order_by))
        return (min_by if self.backwards else max_by)(self.value, sort_key)

    def result(self, *partials: Column) -> Column:
        """Combine the partial results from the row's own block and the preceding blocks into the final value."""
        if self.is_total:
            return sum(coalesce(part, lit(0)) for part in (self.value, *partials))
        return coalesce(*partials)


def running_total(amount: ColumnOrName) -> RunningValue:
    """Compute the cumulative sum up to and including the current row. Nulls count as 0."""
    return RunningValue(as_column(amount), is_total=True)


def previous_value(value: ColumnOrName) -> RunningValue:
    """Select the last non-null value before the current row. Wrap the value in a struct to include nulls."""
    return RunningValue(as_column(value))


def next_value(value: ColumnOrName) -> RunningValue:
    """Select the first non-null value after the current row. Wrap the value in a struct to include nulls."""
    return RunningValue(as_column(value), backwards=True)


def with_running_values(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    details: DataFrame | None = None,
    **specs: RunningValue,
) -> DataFrame:
    """Add running values per ``group_col``, an integer or string column, sorted ascending by ``order_by``.

    Normal groups use a plain window. A hot group is split into blocks that are windowed separately, and
    each block is then combined with the carry-over from the preceding blocks. Per-group ``details``, if
    given, are left joined using the window's partitioning.

    The input is shuffled once but read up to three times, so materialise it if it is expensive to compute.
    """
    sort_cols = [group_col, *order_by]
    hot_groups, split_points = _find_hot_groups(df, sort_cols)
    if not hot_groups:
        windowed = df.withColumns(
            {
                name: spec.result(spec.along(spec.value, [group_col], order_by))
                for name, spec in specs.items()
            }
        )
        return windowed.join(details, group_col, "left") if details else windowed

    block_id = when(col(group_col).isin(hot_groups), col(BLOCK_COLUMN)).otherwise(0)
    blocks_df = with_block_id(df, sort_cols, split_points).withColumn(
        BLOCK_COLUMN, block_id
    )
    block_summaries = (
        blocks_df.filter(col(group_col).isin(hot_groups))
        .groupBy(group_col, BLOCK_COLUMN)
        .agg(*(spec.summary(order_by).alias(name) for name, spec in specs.items()))
    )
    carry_over = block_summaries.select(
        group_col,
        BLOCK_COLUMN,
        *(
            spec.along(col(name), [group_col], [BLOCK_COLUMN]).alias(f"_carried_{name}")
            for name, spec in specs.items()
        ),
    )
    results = {
        name: spec.result(
            spec.along(spec.value, [group_col, BLOCK_COLUMN], order_by),
            col(f"_carried_{name}"),
        )
        for name, spec in specs.items()
    }
    # Safe to broadcast: there are at most two carry-over rows per split point, and a bounded number of split points.
    joined = blocks_df.join(broadcast(carry_over), [group_col, BLOCK_COLUMN], "left")
    windowed = joined.select(
        *df.columns,
        BLOCK_COLUMN,
        *(value.alias(name) for name, value in results.items()),
    )
    if details:
        block_details = details.join(
            broadcast(carry_over.select(group_col, BLOCK_COLUMN)), group_col, "left"
        )
        windowed = windowed.join(
            block_details.withColumns(zero_if_null(BLOCK_COLUMN)),
            [group_col, BLOCK_COLUMN],
            "left",
        )
    return windowed.drop(BLOCK_COLUMN)


def _find_hot_groups(df: DataFrame, sort_cols: Sequence[str]) -> tuple[list, list[str]]:
    """Return the groups with roughly one partition's worth of rows or more, and their sampled split points."""
    split_points = sample_split_points(df, sort_cols)
    groups = [json.loads(point).get(sort_cols[0]) for point in split_points]
    hot_groups = {
        group
        for group, count in Counter(groups).items()
        if count >= BLOCKS_PER_TASK and group is not None
    }
    return sorted(hot_groups), [
        point for point, group in zip(split_points, groups) if group in hot_groups
    ]
