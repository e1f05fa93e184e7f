"""Maintain the loan history as an incrementally refreshed table partitioned by loan month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    struct,
    to_json,
    trunc,
    xxhash64,
)

from duedesk.functions.columns import any_of
from duedesk.functions.fines import money_sum
from duedesk.plans.changes.postings import record_postings
from duedesk.plans.reports.history import HISTORY_COLUMNS, join_fined_loans
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import CATALOGUE, FINES, LOANS, POSTINGS, Table
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store

MONTHLY_HISTORY = "loan_history_by_month"

_SOURCE_TABLES = (LOANS, CATALOGUE, FINES)
# Progress keys: the last fine key at the initial build, and the sum of source revisions at the last refresh.
_BUILD_WATERMARK = "history_built_through"
_REVISIONS_SEEN = "history_revisions_seen"


def update_monthly_history(store: Store) -> None:
    """Refresh the history incrementally, producing the same result as a full rebuild.

    If the three source tables have only had appends, rows with a key above its watermark are appended
    as new files in their month partitions. If rows were updated or deleted, each partition's checksum
    is compared with the source data, and the partitions that differ are overwritten.
    """
    watermarks = {
        table: store.progress.get(_key_watermark_name(table))
        for table in _SOURCE_TABLES
    }
    source_state = {
        _key_watermark_name(table): store.last_key(table) for table in _SOURCE_TABLES
    }
    source_state[_REVISIONS_SEEN] = sum(map(store.revision, _SOURCE_TABLES))
    if source_state.items() <= store.progress.items():
        return
    month = trunc("loan_date", "month").alias("loan_month")
    history = join_fined_loans(*store.read_all(*_SOURCE_TABLES)).select(
        *HISTORY_COLUMNS, "fine_id", month
    )

    if not store.holds(MONTHLY_HISTORY):
        store.replace(
            MONTHLY_HISTORY, _rebalance_by_month(history), partition_by="loan_month"
        )
        store.progress[_BUILD_WATERMARK] = store.last_key(FINES)
    elif source_state[_REVISIONS_SEEN] == store.progress.get(_REVISIONS_SEEN):
        appended_tables = (
            table
            for table in _SOURCE_TABLES
            if store.last_key(table) > watermarks[table]
        )
        store.append(
            MONTHLY_HISTORY,
            _rebalance_by_month(
                history.filter(
                    any_of(
                        col(table.key) > watermarks[table] for table in appended_tables
                    )
                )
            ),
        )
    else:
        stale_months = materialise(
            _find_changed_months(store.read(MONTHLY_HISTORY), history)
        )
        store.remove(MONTHLY_HISTORY, stale_months)
        store.append(
            MONTHLY_HISTORY,
            _rebalance_by_month(history.join(stale_months, "loan_month", "left_semi")),
        )
    store.progress |= source_state


def _key_watermark_name(table: Table) -> str:
    return f"history_{table.name}_seen_through"


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    """Rebalance so that a small month is written as one file and a skewed month is split across tasks."""
    return df.hint("rebalance", "loan_month")


def _find_changed_months(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return the months that differ, using an XOR checksum in which matching rows cancel out.

    Rows are hashed as JSON so that the position of a null affects the hash.
    """
    checksum = bit_xor(xxhash64(to_json(struct(*current.columns)))).alias("checksum")
    monthly_checksums = stored.unionByName(current).groupBy("loan_month").agg(checksum)
    return monthly_checksums.filter(col("checksum") != 0).select("loan_month")


def refresh_loan_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Write the loan history partitioned by loan month, then record pending fines and refresh it.

    Returns one row per month, with counts of the rows from the initial build and those added since.
    """
    store = Store(spark, data_dir, store_dir)
    update_monthly_history(store)
    store.publish()
    record_postings(store, store.read(POSTINGS), policy)
    update_monthly_history(store)
    store.publish()

    is_new = col("fine_id") > store.progress[_BUILD_WATERMARK]
    return (
        store.read(MONTHLY_HISTORY)
        .groupBy("loan_month")
        .agg(
            count_if(~is_new).alias("rows_before"),
            count_if(is_new).alias("rows_added"),
            money_sum("fine_owed").alias("fines_owed"),
            money_sum("outstanding_balance").alias("outstanding"),
        )
    )
