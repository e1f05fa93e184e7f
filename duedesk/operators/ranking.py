"""Top-N selection per group, without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from duedesk.functions.columns import ColumnOrName
from duedesk.operators.joins import semi_join_by_key, union_all


def top_per_group(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in every map task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so no single task receives all of a large group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n)


def resolve_unique_claims(
    claims: DataFrame, existing_df: DataFrame, value: Column, claim_id: str
) -> DataFrame:
    """Return the earliest ``claim_id`` for each value not already in ``existing_df``. Null counts as a value.

    This enforces a unique constraint on a whole batch as if its rows were inserted sequentially. Accepted
    claims are returned by ID, so joining them back is not skewed even when many claims share a value.
    """
    # Wrap the value in a struct to make the join null-safe.
    null_safe_key = struct(value).alias("_value")
    requested = claims.select(null_safe_key, claim_id, lit(False).alias("_held"))
    conflicts = semi_join_by_key(
        existing_df.select(null_safe_key, lit(True).alias("_held")), requested, "_value"
    )
    return (
        union_all([requested, conflicts])
        .groupBy("_value")
        .agg(F.min(claim_id).alias(claim_id), F.max("_held").alias("_held"))
        .filter(~col("_held"))
        .select(claim_id)
    )
