"""Test the jobs that modify tables: stored output, failure recovery, idempotency and incremental runs."""

from __future__ import annotations

import random

import pytest

from duedesk.jobs import JOBS
from duedesk.plain_sql import load_plain_sql
from duedesk.plans.changes import (
    catalogue,
    checkouts,
    deletions,
    member_updates,
    pending,
    postings,
    registration,
)
from duedesk.plans.changes.pending import apply_pending_changes
from duedesk.schemas import (
    ARCHIVE,
    CATALOGUE,
    CHECKOUTS,
    FINES,
    INTAKE,
    LOANS,
    MEMBER_CHANGES,
    MEMBERS,
    POSTINGS,
    RETURNS,
    STORED_TABLES,
)
from duedesk.sources import store as store_module
from duedesk.sources.manifest import load_manifest
from duedesk.sources.store import Store
from tests.awkward import make_edge_case_tables
from tests.rows import item, item_return, loan, member, update
from tests.support import (
    assert_matches_sql,
    append_feed_file,
    sort_rows,
    split_into_batches,
    query,
    rows_of,
    run_selected,
    write_export,
)

# Expected table contents after each job. `result` is a CTE holding the job's plain SQL query.
EXPECTED_TABLES = {
    "merge_catalogue_updates": {
        CATALOGUE: "SELECT * EXCLUDE (merge_action) FROM result"
    },
    "update_member_details": {
        MEMBERS: """SELECT m.* REPLACE (r.last_name AS last_name, r.telephone_number AS telephone_number)
                    FROM members m JOIN result r USING (member_id)"""
    },
    "record_loans": {
        LOANS: f"FROM loans UNION ALL SELECT {', '.join(LOANS.input_columns)} FROM result WHERE outcome = 'accepted'"
    },
    "record_repayments": {
        FINES: f"FROM fine_repayments UNION ALL SELECT {', '.join(FINES.input_columns)} FROM result WHERE fine_id > 0"
    },
    "record_returns": {
        LOANS: "SELECT l.* REPLACE (r.return_date AS return_date) FROM loans l JOIN result r USING (loan_id)"
    },
    "close_open_loans": {
        LOANS: """SELECT l.* REPLACE (coalesce(l.return_date, r.return_date) AS return_date)
                  FROM loans l LEFT JOIN result r USING (loan_id)"""
    },
    "release_returned_items": {
        CATALOGUE: "SELECT c.* REPLACE (new_status AS current_status) FROM catalogue c JOIN result USING (item_id)"
    },
    "item_status_reconciliation": {
        CATALOGUE: """SELECT c.* REPLACE (coalesce(expected_status, c.current_status) AS current_status)
                      FROM catalogue c LEFT JOIN result USING (item_id)"""
    },
    "delete_members": {
        MEMBERS: "FROM members ANTI JOIN (FROM result WHERE outcome = 'deleted') USING (member_id)",
        LOANS: "FROM loans",
    },
    "cascade_delete": {
        ARCHIVE: f"SELECT * EXCLUDE (is_new) FROM ({load_plain_sql('archive_deleted_members')})",
        **{
            table: f"""FROM {table.name}
                       WHERE {table.key} NOT IN (SELECT row_key FROM result WHERE table_name = '{table.name}')"""
            for table in (MEMBERS, LOANS, FINES)
        },
    },
    "register_after_delete": {
        LOANS: f"FROM loans ANTI JOIN ({load_plain_sql('deleted_members')}) USING (member_id)",
    },
    "quarantine_orphans": {
        LOANS: "FROM loans SEMI JOIN members USING (member_id) SEMI JOIN catalogue USING (item_id)",
        FINES: """FROM fine_repayments SEMI JOIN (
                      FROM loans JOIN members USING (member_id) JOIN catalogue USING (item_id)
                  ) USING (loan_id)""",
    },
    "purge_settled_memberships": {
        MEMBERS: "FROM members ANTI JOIN result USING (member_id)",
        LOANS: "FROM loans ANTI JOIN result USING (member_id)",
    },
}


@pytest.fixture(scope="module")
def runs(request, spark, awkward_export, tmp_path_factory):
    stores_dir = tmp_path_factory.mktemp("stores")

    def run_twice(name):
        for _ in range(2):
            JOBS[name](spark, awkward_export, str(stores_dir / name))
            store = Store(spark, awkward_export, str(stores_dir / name))
            for table, sql in EXPECTED_TABLES[name].items():
                expected = query(
                    awkward_export, f"WITH result AS ({load_plain_sql(name)}) {sql}"
                )
                assert rows_of(store.read(table), *table.input_columns) == sort_rows(
                    expected
                )
                assert store.read(table).schema == table.schema

    return run_selected(request, run_twice)


@pytest.mark.parametrize("name", EXPECTED_TABLES)
def test_job_writes_expected_tables_and_is_idempotent(runs, name):
    runs[name].result()


def test_nightly_run_recovers_from_failed_commit_and_is_idempotent(
    spark, awkward_export, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(store_module, "commit_manifest", fail_commit)
        with pytest.raises(InterruptedError):
            apply_pending_changes(spark, awkward_export, str(tmp_path))
    assert load_manifest(spark, str(tmp_path)) is None

    for _ in range(2):
        report_df = apply_pending_changes(spark, awkward_export, str(tmp_path))
        assert_matches_sql(report_df, "apply_pending_changes", awkward_export)
        assert load_manifest(spark, str(tmp_path)).number == 1

    store = Store(spark, awkward_export, str(tmp_path))
    outcome_logs = (
        catalogue.NEW_ITEM_LOG,
        registration.REGISTRATION_LOG,
        member_updates.UPDATE_LOG,
        checkouts.CHECKOUT_LOG,
        postings.POSTING_LOG,
        deletions.DELETION_LOG,
    )
    for log in outcome_logs:
        outcomes = rows_of(store.read(log.outcomes), log.call_id, "outcome")
        rejected = [row for row in outcomes if row[1] not in ("accepted", "deleted")]
        assert (
            rejected
            and rows_of(store.read(log.refusals), log.call_id, "reason") == rejected
        )

    def find_orphans(data_dir):
        return {
            row
            for row in rows_of(JOBS["check_foreign_keys"](spark, data_dir))
            if row[0] in ("loans", FINES.name)
        }

    assert find_orphans(str(tmp_path)) <= find_orphans(awkward_export)


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        ("append_rows", INTAKE),
        ("update_member_details", MEMBER_CHANGES),
        ("member_detail_history", MEMBER_CHANGES),
    ],
)
def test_incremental_runs_match_full_run(spark, tmp_path, job, feed):
    tables = make_edge_case_tables(seed=2)
    export = write_export(tmp_path / "export", tables, live=[feed])
    for batch in split_into_batches(tables[feed], 2):
        append_feed_file(export, feed, batch)
        result_df = JOBS[job](spark, export, str(tmp_path / "store"))
    assert_matches_sql(result_df, job, export)


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        ("update_member_details", MEMBER_CHANGES),
        ("member_detail_history", MEMBER_CHANGES),
        ("merge_catalogue_updates", INTAKE),
        ("record_returns", RETURNS),
        ("release_returned_items", RETURNS),
    ],
)
def test_out_of_order_batches_and_rerun_match_full_run(spark, tmp_path, job, feed):
    tables = make_edge_case_tables(seed=4)
    export = write_export(tmp_path / "export", tables, live=[feed])
    # New items are assigned keys in arrival order, so only corrections in the intake feed are order-independent.
    events = [event for event in tables[feed] if feed != INTAKE or event.get("item_id")]
    for batch in [
        *split_into_batches(random.Random(0).sample(events, len(events)), 3),
        [],
    ]:
        append_feed_file(export, feed, batch)
        result_df = JOBS[job](spark, export, str(tmp_path / "store"))
    assert_matches_sql(result_df, job, export)


def test_late_event_preserves_return_date_but_can_change_item_status(spark, tmp_path):
    items = [item(item_id, current_status="ON LOAN") for item_id in (1, 2)]
    loans = [loan(1, 1, 1, back="2023-02-01"), loan(2, 1, 2)]
    export = write_export(
        tmp_path / "export", {CATALOGUE: items, LOANS: loans}, live=[RETURNS]
    )

    def ingest(*events):
        append_feed_file(export, RETURNS, events)
        result_df = JOBS["stream_item_returns"](spark, export, str(tmp_path / "store"))
        return [(str(row[3]), row[4]) for row in rows_of(result_df)]

    day = "2023-03-09"
    assert ingest(item_return(8, 1, day), item_return(9, 2, day)) == [
        (day, "Available"),
        (day, "ON LOAN"),
    ]
    assert ingest(item_return(3, 1, None), item_return(4, 2, "2023-03-01")) == [
        (day, "ON LOAN"),
        (day, "Available"),
    ]


def test_nightly_run_is_independent_of_thread_order(
    spark, awkward_export, tmp_path, monkeypatch
):
    snapshots = []
    for order in (list, reversed):
        monkeypatch.setattr(
            pending,
            "run_concurrently",
            lambda _, *steps: [step() for step in order(steps)],
        )
        apply_pending_changes(spark, awkward_export, str(tmp_path / order.__name__))
        store = Store(spark, awkward_export, str(tmp_path / order.__name__))
        snapshots.append(
            [
                rows_of(df)
                for df in store.read_all(*STORED_TABLES, postings.POSTING_LOG.outcomes)
            ]
        )
    assert snapshots[0] == snapshots[1]


def test_second_export_appends_to_member_detail_history(spark, tmp_path):
    first = {MEMBERS: [member(1, last_name="A")], MEMBER_CHANGES: [update(1, 1, "B")]}
    second = {
        MEMBERS: [member(1, last_name="B"), member(2, last_name="N")],
        MEMBER_CHANGES: [update(2, 1, "C")],
    }
    for index, tables in enumerate([first, second]):
        export = write_export(tmp_path / str(index), tables)
        history_df = JOBS["member_detail_history"](
            spark, export, str(tmp_path / "store")
        )
    assert [row[:3] for row in rows_of(history_df)] == [
        (1, 1, "A"),
        (1, 2, "B"),
        (1, 3, "C"),
        (2, 1, "N"),
    ]


def test_history_refresh_matches_full_rebuild_after_other_jobs(
    spark, awkward_export, tmp_path
):
    JOBS["refresh_loan_history"](spark, awkward_export, str(tmp_path))
    for job in ("insert_all", "cascade_delete", "merge_catalogue_updates"):
        JOBS[job](spark, awkward_export, str(tmp_path))
        JOBS["refresh_loan_history"](spark, awkward_export, str(tmp_path))
        rebuilt_df = JOBS["loan_history"](spark, str(tmp_path))
        history_df = Store(spark, awkward_export, str(tmp_path)).read(
            "loan_history_by_month"
        )
        assert rows_of(history_df, *rebuilt_df.columns) == rows_of(rebuilt_df), job


def test_applies_late_arriving_checkouts(spark, tmp_path):
    tables = make_edge_case_tables(seed=2)
    export = write_export(tmp_path / "export", tables, live=[CHECKOUTS])
    for batch in reversed(split_into_batches(tables[CHECKOUTS], 2)):
        append_feed_file(export, CHECKOUTS, batch)
        result_df = checkouts.record_loans(spark, export, str(tmp_path / "store"))
    expected = query(export, load_plain_sql("record_loans"))
    assert rows_of(result_df, "checkout_id", "outcome") == sort_rows(
        row[:2] for row in expected
    )
    assert rows_of(result_df, "loan_id") == sort_rows(row[2:3] for row in expected)


def test_history_refresh_appends_files_without_rewriting_existing_ones(spark, tmp_path):
    tables = make_edge_case_tables(seed=3)
    export = write_export(tmp_path / "export", tables, live=[POSTINGS])
    store_dir = str(tmp_path / "store")
    file_sets = []
    for batch in [*split_into_batches(tables[POSTINGS], 2), tables[POSTINGS]]:
        append_feed_file(export, POSTINGS, batch)
        result_df = JOBS["refresh_loan_history"](spark, export, store_dir)
        history_df = Store(spark, export, store_dir).read("loan_history_by_month")
        file_sets.append(set(history_df.inputFiles()))
    assert file_sets[0] < file_sets[1] == file_sets[2] and all(
        "/loan_month=" in path for path in file_sets[2]
    )
    assert_matches_sql(result_df, "refresh_loan_history", export)
    rebuilt_df = JOBS["loan_history"](spark, store_dir)
    assert rows_of(history_df, *rebuilt_df.columns) == rows_of(rebuilt_df)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ("archive_deleted_members", "cascade_delete"),
        ("record_returns", "release_returned_items"),
    ],
)
def test_job_completes_when_first_step_already_ran(
    spark, awkward_export, tmp_path, first, second
):
    JOBS[first](spark, awkward_export, str(tmp_path))
    assert_matches_sql(
        JOBS[second](spark, awkward_export, str(tmp_path)), second, awkward_export
    )


def test_non_cascading_delete_does_not_orphan_loans_of_archived_members(
    spark, awkward_export, tmp_path
):
    deletions.archive_deleted_members(spark, awkward_export, str(tmp_path))
    deletions.delete_members(spark, awkward_export, str(tmp_path))
    assert_matches_sql(
        JOBS["check_foreign_keys"](spark, str(tmp_path)),
        "check_foreign_keys",
        awkward_export,
    )


def test_typed_load_casts_valid_rows_and_stores_rejected_rows_as_text(
    spark, awkward_export, tmp_path
):
    catalogue.typed_load(spark, awkward_export, str(tmp_path))
    typed_df, rejected_df = Store(spark, awkward_export, str(tmp_path)).read_all(
        "typed_intake", "rejected_intake"
    )
    sql_fragment = (
        f"FROM ({load_plain_sql('converted_intake')}) WHERE failed_columns IS"
    )
    expected_typed = query(
        awkward_export, f"SELECT intake_id, typed_added {sql_fragment} NULL"
    )
    expected_rejected = query(
        awkward_export, f"SELECT intake_id, added_date {sql_fragment} NOT NULL"
    )
    assert rows_of(typed_df, "intake_id", "added_date") == sort_rows(expected_typed)
    assert rows_of(rejected_df, "intake_id", "added_date") == sort_rows(
        expected_rejected
    )
