"""Assign gap-free sequential surrogate keys at any scale."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import count, from_json, get, lit, when

from duedesk.operators.blocks import BLOCK_COLUMN, sample_split_points, with_block_id


class KeyAssignment(NamedTuple):
    """The rows with their new keys, and the last key assigned."""

    rows: DataFrame
    last_key: int


def assign_keys(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    last_key: int = 0,
    where: Column | None = None,
) -> KeyAssignment:
    """Assign sequential keys in column ``key``, starting at ``last_key + 1``, by ascending ``order``.

    If ``where`` is given, only matching rows get a key and the others get null. If ``order``
    has no ties, the keys don't depend on how the input is partitioned.

    The rows are shuffled once. Two narrow passes before that sample them and count each block, so
    materialise an input that is expensive to compute.
    """
    count_flag = lit(1) if where is None else when(where, 1)
    split_points = sample_split_points(df, order)
    blocks_df = with_block_id(df, order, split_points)
    # Collects one count per block, and the number of blocks is bounded.
    block_sizes = dict(blocks_df.groupBy(BLOCK_COLUMN).agg(count(count_flag)).collect())
    offsets = list(
        accumulate(
            (block_sizes.get(block, 0) for block in range(len(split_points) + 1)),
            initial=last_key,
        )
    )

    block_offset = get(
        from_json(lit(json.dumps(offsets)), "array<bigint>"), BLOCK_COLUMN
    )
    running_window = (
        Window.partitionBy(BLOCK_COLUMN)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    new_key = when(
        count_flag.isNotNull(), block_offset + count(count_flag).over(running_window)
    )
    return KeyAssignment(
        blocks_df.withColumn(key, new_key).drop(BLOCK_COLUMN), offsets[-1]
    )
