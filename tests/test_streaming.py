"""Streaming results must match batch results regardless of micro-batch boundaries, reordering and restarts."""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import make_dt_interval

from duedesk.functions.columns import timestamp_ntz_literal
from duedesk.jobs import JOBS
from duedesk.operators.joins import semi_join_by_time_range
from duedesk.schemas import CHECKOUTS, LOANS, MEMBER_CHANGES, POSTINGS, RETURNS
from duedesk.sources import store as store_module
from duedesk.streaming.runner import TriggerConfig
from duedesk.streaming.visits import stream_desk_visits
from tests.awkward import make_edge_case_tables
from tests.rows import CALL_TIME, checkout, item_return, loan, update
from tests.support import (
    assert_matches_sql,
    append_feed_file,
    make_dataframe,
    split_into_batches,
    rows_of,
    run_selected,
    write_export,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

ORDER_DEPENDENT_FEEDS = {
    "stream_member_archive": [MEMBER_CHANGES],
    "stream_checkout_intake": [CHECKOUTS],
}
ORDER_INDEPENDENT_FEEDS = {
    "stream_item_returns": [RETURNS],
    "stream_member_changes": [MEMBER_CHANGES],
    "stream_daily_loan_counts": [CHECKOUTS],
    "stream_fine_balances": [POSTINGS],
    "stream_checkout_return_match": [CHECKOUTS, RETURNS],
    "stream_desk_visits": [CHECKOUTS],
}
FEEDS = ORDER_DEPENDENT_FEEDS | ORDER_INDEPENDENT_FEEDS


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")
    original_commit = store_module.commit_manifest
    failure_points = {}

    def commit_with_fault_injection(spark, store_dir, manifest):
        failure_point = failure_points.pop(store_dir, None)
        if failure_point != "before publishing":
            original_commit(spark, store_dir, manifest)
        if failure_point:
            raise InterruptedError(failure_point)

    def check_stream(name):
        tables = make_edge_case_tables(seed=5)
        export = write_export(base_dir / name, tables, live=FEEDS[name])
        store_dir = str(base_dir / name / "store")
        if name in ORDER_INDEPENDENT_FEEDS:
            for feed in FEEDS[name]:
                random.Random(0).shuffle(tables[feed])

        def append_batch_and_run(batch_index):
            for feed in FEEDS[name]:
                append_feed_file(
                    export, feed, split_into_batches(tables[feed], 3)[batch_index]
                )
            return JOBS[name](spark, export, store_dir, pace=ONE_FILE_PER_BATCH)

        initial_df = JOBS[name](spark, export, store_dir)
        append_batch_and_run(0)
        for batch_index, failure_point in enumerate(
            ["before publishing", "after publishing"], 1
        ):
            failure_points[store_dir] = failure_point
            with pytest.raises(StreamingQueryException, match=failure_point):
                append_batch_and_run(batch_index)
        # Redeliver the entire first batch as duplicate input.
        result_df = append_batch_and_run(0)
        assert_matches_sql(result_df, name, export)
        assert initial_df.dtypes == result_df.dtypes

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store_module, "commit_manifest", commit_with_fault_injection)
        return run_selected(request, check_stream)


@pytest.mark.parametrize("name", FEEDS)
def test_restarts_and_duplicates_do_not_change_results(interrupted_runs, name):
    interrupted_runs[name].result()


def test_late_checkout_merges_two_visits(spark, tmp_path):
    export = write_export(tmp_path / "export", {}, live=[CHECKOUTS])
    store_dir = str(tmp_path / "store")
    start, middle, end = (
        CALL_TIME + timedelta(minutes=minutes) for minutes in (0, 30, 60)
    )
    append_feed_file(
        export,
        CHECKOUTS,
        [checkout(1, 7, 1, entered_at=start), checkout(2, 7, 1, entered_at=end)],
    )
    assert rows_of(stream_desk_visits(spark, export, store_dir)) == [
        (7, start, start, 1),
        (7, end, end, 1),
    ]
    append_feed_file(export, CHECKOUTS, [checkout(3, 7, 1, entered_at=middle)])
    assert rows_of(stream_desk_visits(spark, export, store_dir)) == [(7, start, end, 3)]


def test_small_batch_writes_only_changed_loans(spark, tmp_path):
    export = write_export(tmp_path / "export", {}, live=[LOANS, RETURNS])
    store_dir = tmp_path / "store"
    for batch in split_into_batches(
        [loan(key, 1, key % 100) for key in range(1600)], 16
    ):
        append_feed_file(export, LOANS, batch)
    files_after_batch = []
    for batch_index in range(2):
        append_feed_file(
            export, RETURNS, [item_return(batch_index, batch_index, "2023-03-01")]
        )
        JOBS["stream_item_returns"](spark, export, str(store_dir))
        files_after_batch.append(set(store_dir.glob("tables/loans/*/*.parquet")))
    # Expect the item's 16 updated loans, plus one delete key that removes their previous versions.
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in files_after_batch[1] - files_after_batch[0]
        )
        == 17
    )


def test_scratch_files_do_not_accumulate_across_batches(spark, tmp_path):
    export = write_export(tmp_path / "export", {}, live=[MEMBER_CHANGES])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    for batch_index in range(10):
        append_feed_file(export, MEMBER_CHANGES, [update(batch_index, 1, "Name")])
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    JOBS["stream_member_changes"](
        spark, export, str(tmp_path / "store"), pace=ONE_FILE_PER_BATCH
    )
    assert len(list((tmp_path / "store" / "versions").glob("*.json"))) == 10
    assert set(checkpoint_dir.rglob("*.parquet")) == files_before


def test_semi_join_keeps_only_rows_within_time_range(spark):
    def timestamp_at_offset(minutes):
        return timestamp_ntz_literal(CALL_TIME) + make_dt_interval(mins=minutes)

    intervals = [
        (1, -90, -31),
        (1, -80, -30),
        (1, 10, 10),
        (1, 11, 12),
        (1, 300, 900),
        (2, 0, 0),
    ]
    intervals_df = make_dataframe(
        spark, "key int, a int, b int", intervals
    ).withColumns(
        {"since": timestamp_at_offset("a"), "until": timestamp_at_offset("b")}
    )
    events_df = make_dataframe(
        spark, "key int, time int", [(1, 0), (1, 600), (1, 700)]
    ).withColumn("time", timestamp_at_offset("time"))
    matched_df = semi_join_by_time_range(
        intervals_df,
        events_df,
        "key",
        ("since", "until"),
        timedelta(minutes=10),
        timedelta(minutes=30),
    )
    assert rows_of(matched_df, "key", "a") == [(1, -80), (1, 10), (1, 300)]
