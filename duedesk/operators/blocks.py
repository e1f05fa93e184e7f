"""Split a table into ordered range blocks of similar size, without shuffling it.

A window over a whole table, or over a hot key with a third of its rows, runs in one task. After
splitting, the window runs per block, and only one summary row per block has to be combined.

The split points are sampled rows, and a row's block id is a pure function of its values. Unlike the
partition id after a range shuffle, it is therefore stable across passes and task retries. The
sample affects only how balanced the blocks are, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    get,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from duedesk.session import shuffle_partitions
from duedesk.sources.scratch import materialise

BLOCK_COLUMN = "_block"
BLOCKS_PER_TASK = 16

# Split points are collected and sent to every task, so their number is capped regardless of input size.
MAX_SPLIT_POINTS = 2**16 - 1

# A small input gets few split points, regardless of the number of shuffle partitions.
_MIN_SPLIT_POINTS = 63
_MIN_BLOCK_ROWS = 5_000

_MAX_LITERAL_SPLIT_POINTS = 255


def sample_split_points(df: DataFrame, order: Sequence[str]) -> list[str]:
    """Sample a few rows per shuffle partition and return their ``order`` columns as JSON objects (at least one)."""
    row_hash = xxhash64(*order)
    n_buckets = min(
        BLOCKS_PER_TASK * shuffle_partitions(df.sparkSession) - 1, MAX_SPLIT_POINTS
    )
    sample_row = struct(*(min_by(name, row_hash).alias(name) for name in order))
    samples = sorted(
        df.groupBy(pmod(row_hash, lit(n_buckets)))
        .agg(count("*"), to_json(sample_row))
        .collect()
    )
    n_split_points = max(
        sum(size for _, size, _ in samples) // _MIN_BLOCK_ROWS, _MIN_SPLIT_POINTS
    )
    return [split_point for _, _, split_point in samples[:n_split_points]] or ["{}"]


def with_block_id(
    df: DataFrame, order: Sequence[str], split_points: Sequence[str]
) -> DataFrame:
    """Add ``BLOCK_COLUMN``: the number of split points that sort at or before the row, found by binary search."""
    key_schema = df.select(*order).schema
    sorted_points = sort_array(
        from_json(lit(f"[{','.join(split_points)}]"), ArrayType(key_schema))
    )
    if len(split_points) > _MAX_LITERAL_SPLIT_POINTS:
        # Each task would deserialise a large literal object by object. A scalar subquery's result is sent as raw bytes.
        single_row_df = df.sparkSession.range(1, numPartitions=1)
        sorted_points = materialise(
            single_row_df.select(sorted_points.alias("cuts"))
        ).scalar()

    sort_key = struct(*order)
    block_id = col(BLOCK_COLUMN)
    df = df.withColumn(BLOCK_COLUMN, lit(0))
    for power in reversed(range(len(split_points).bit_length())):
        step = 2**power
        at_or_after_split = sort_key >= get(sorted_points, block_id + (step - 1))
        df = df.withColumn(
            BLOCK_COLUMN, block_id + when(at_or_after_split, step).otherwise(0)
        )
    return df
