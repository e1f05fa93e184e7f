"""Circulation desk scenarios on a ten-item library, checked against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from duedesk.plans.changes.inserts import InsertRejectedError, insert_batch
from duedesk.plans.changes.loading import assign_identity
from duedesk.plans.changes.member_updates import update_members
from duedesk.plans.changes.purge import (
    DeleteRejectedError,
    archive_and_delete_members,
    purge_impact_report,
)
from duedesk.plans.changes.registration import (
    register_after_delete,
    register_applicants,
)
from duedesk.plans.changes.returns import (
    RETURNED_LOANS,
    record_return_events,
    release_items,
)
from duedesk.plans.reports.due import (
    due_soon_reminder_pages,
    due_soon_reminders,
    fine_owed,
    loans_due_soon,
    overdue_days,
)
from duedesk.plans.reports.history import loan_history
from duedesk.plans.reports.requests import (
    find_members,
    item_loans,
    item_lookup,
    loan_count_on_date,
    filter_members_by_name,
)
from duedesk.plans.reports.routines import sql_routines
from duedesk.plans.reports.search import catalogue_search
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import (
    APPLICATIONS,
    ARCHIVE,
    CATALOGUE,
    FINES,
    LOANS,
    MEMBER_CHANGES,
    MEMBERS,
    RETURNS,
)
from duedesk.sources.store import Store
from tests.rows import (
    application,
    archived_member,
    member_deletion,
    fine,
    item,
    item_return,
    loan,
    member,
    update,
)
from tests.support import (
    make_dataframe,
    get_physical_plan,
    rows_of,
    to_arrow,
    write_export,
)

# All names and titles are fictional.
ITEMS = [
    ("First Steps in Statistics", 2022, "Available"),
    ("The Harbour", 2023, "On Loan"),
    ("Notes on the Relational Model", 2002, "Available"),
    ("Contour Integrals", 2015, "On Loan"),
    ("Last Train North", 2021, "Overdue"),
    ("Blue Hours", 2013, "On Loan"),
    ("Evening Songs", 2012, "Available"),
    ("The Road to the Stars", 1979, "Removed"),
    ("Teaching Mathematics", 2014, "Available"),
    ("Lone Scout", 2016, "Lost"),
]
LIBRARY = {
    MEMBERS: [
        member(key, last_name=name)
        for key, name in enumerate(["Alder", "Birch", "Cedar", "Damson", "Elm"], 1)
    ],
    CATALOGUE: [
        item(key, item_title=title, year_of_publication=year, current_status=status)
        for key, (title, year, status) in enumerate(ITEMS, 1)
    ],
    LOANS: [
        loan(1, 2, 5, "2023-03-27", "2023-03-29"),
        loan(2, 3, 4, "2023-02-28", "2023-03-28"),
        loan(3, 2, 6, "2023-01-10", "2023-02-07"),
        loan(4, 5, 2, "2023-03-30", "2023-04-03", "2023-04-03"),
        loan(5, 1, 8, "2020-06-01", "2020-06-15", "2020-06-25"),
        loan(6, 4, 7, "2020-06-01", "2020-06-15", "2020-06-15"),
    ],
    FINES: [
        fine(1, 5, "1.00", "0.40"),
        fine(2, 1, "0.70"),
        fine(3, 3, "5.70", "5.00"),
        fine(4, 5, "2.00", "2.50"),
    ],
}


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("desk"), LIBRARY)


def calls(spark, table, *rows):
    return spark.createDataFrame(to_arrow(table, rows))


def collect_column(df, column):
    return [row[column] for row in df.collect()]


@pytest.mark.parametrize(
    ("search_text", "items"),
    [
        ("the ", [2, 3, 8]),
        ("the", [2, 9, 3, 8]),
        ("h_rbour", [2]),
        ("[bc]lue", [6]),
        ("Notes on the Relatio, and anything at all", [3]),
        ("", [2, 1, 5, 10, 4, 9, 6, 7, 3, 8]),
        ("\\", []),
        ("' OR true --", []),
        (None, []),
    ],
)
def test_search_returns_matches_newest_first(spark, export, search_text, items):
    assert (
        collect_column(catalogue_search(spark, export, search_text), "item_id") == items
    )


@pytest.mark.parametrize(
    ("clock", "open_only", "loans"),
    [
        ("2023-04-05 12:00", False, []),
        ("2023-03-27 12:00", False, [1, 2]),
        ("2023-03-29 12:00", False, [4]),
        ("2023-03-29 12:00", True, []),
        ("2023-03-29 00:00", False, []),
    ],
)
def test_due_soon_bounds_are_exclusive(spark, export, clock, open_only, loans):
    due_df = loans_due_soon(
        spark, export, Policy(clock=datetime.fromisoformat(clock)), open_only
    )
    assert sorted(collect_column(due_df, "loan_id")) == loans
    assert "GreaterThan(due_date" in get_physical_plan(due_df)


@pytest.mark.parametrize(
    ("on_date", "count"), [(date(2020, 6, 1), 2), (date(2000, 1, 1), 0), (None, 0)]
)
def test_loan_count_on_date(spark, export, on_date, count):
    assert rows_of(loan_count_on_date(spark, export, on_date)) == [(count,)]


def test_point_lookups_use_predicate_pushdown(spark, export):
    assert collect_column(
        find_members(spark, export, last_name="BIRCH "), "member_id"
    ) == [2]
    item_df = item_lookup(spark, export, item_id=6)
    loans_df = item_loans(spark, export, item_id=6)
    assert (
        collect_column(item_df, "current_status"),
        collect_column(loans_df, "loan_id"),
    ) == (["On Loan"], [3])
    assert all(
        "EqualTo(item_id,6)" in get_physical_plan(df) for df in (item_df, loans_df)
    )


def test_history_prunes_unused_columns(spark, export):
    plan = get_physical_plan(loan_history(spark, export))
    assert "item_title" in plan and not any(
        column in plan for column in ("author", "member_id", "return_date")
    )


def test_history_is_sorted_by_loan_and_excludes_loans_without_fines(spark, export):
    assert collect_column(loan_history(spark, export), "loan_id") == [1, 3, 5, 5]
    assert spark.sql("SELECT sum(outstanding_balance) FROM loan_history").first()[
        0
    ] == Decimal("1.50")


def test_bulk_borrower_reminders_list_all_titles_in_order(spark, tmp_path):
    loans = [
        loan(30_000 * (key - 20), 1, key, due=f"2023-04-0{9 - key % 2}")
        for key in range(45)
    ]
    export = write_export(
        tmp_path, {MEMBERS: [member(1)], CATALOGUE: map(item, range(45)), LOANS: loans}
    )
    titles = [f"Title {key}" for key in [*range(1, 45, 2), *range(0, 45, 2)]]
    assert rows_of(due_soon_reminders(spark, export), "loans_due", "titles") == [
        (45, " | ".join(titles))
    ]
    pages = rows_of(due_soon_reminder_pages(spark, export), "page", "titles")
    assert pages == [
        (1, " | ".join(titles[:20])),
        (2, " | ".join(titles[20:40])),
        (3, " | ".join(titles[40:])),
    ]


def test_identity_keys_follow_sort_order_and_continue_from_last_key(spark, export):
    keyed_df = assign_identity(spark, export, order=["member_id"], last_key=100)
    assert rows_of(keyed_df, "new_loan_id", "loan_id") == list(
        enumerate([5, 1, 3, 2, 6, 4], 101)
    )
    assert keyed_df.schema["new_loan_id"].metadata == {"last_key": 106}


def test_sql_routines_match_jobs_and_can_be_replaced(spark, export):
    sql_routines(spark, export)
    policy = Policy(clock=datetime(2023, 3, 30), daily_rate=Decimal("0.25"))
    sql_routines(spark, export, policy=policy)
    per_loan_sql = (
        f"SELECT loan_id, due_date, {{}} FROM parquet.`{export}/loans.parquet`"
    )
    days_df = spark.sql(per_loan_sql.format("overdue_days(loan_date, due_date)"))
    fines_df = spark.sql(per_loan_sql.format("fine_owed(loan_date, due_date, 0.25)"))
    assert rows_of(days_df) == rows_of(overdue_days(spark, export, policy))
    assert rows_of(fines_df) == rows_of(fine_owed(spark, export, policy))
    assert collect_column(
        spark.sql("SELECT * FROM search_catalogue('[st]he')"), "item_id"
    ) == [2, 9, 3, 8]
    null_args_sql = "SELECT loans_on_date(NULL), fine_owed(NULL, NULL, 1), fine_owed(NULL, DATE '2023-01-01', NULL)"
    assert rows_of(spark.sql(null_args_sql)) == [(0, None, None)]


@pytest.mark.parametrize(
    ("item_id", "returned", "first_returns", "status"),
    [
        (6, "2023-04-05", False, "On Loan"),
        (6, "2023-04-05", True, "Available"),
        (2, "2023-04-04", False, "Available"),
        (2, "2023-04-03", True, "On Loan"),
        (2, "2023-01-01", True, "On Loan"),
        (8, "2023-04-05", True, "Removed"),
    ],
)
def test_item_status_after_return(
    spark, export, item_id, returned, first_returns, status
):
    store = Store(spark, export)
    record_return_events(
        store, calls(spark, RETURNS, item_return(1, item_id, returned))
    )
    release_items(store, Policy(release_on_first_return=first_returns))
    assert collect_column(
        store.read(CATALOGUE).filter(col("item_id") == item_id), "current_status"
    ) == [status]


def test_daily_changes_end_to_end(spark, export):
    store = Store(spark, export)
    update_members(
        store,
        calls(
            spark,
            MEMBER_CHANGES,
            update(1, 3, "Rowan", "555-0199"),
            update(2, 99, "Nobody"),
        ),
    )
    renamed_df = filter_members_by_name(store.read(MEMBERS), last_name="ROWAN ")
    assert rows_of(renamed_df, "member_id", "telephone_number") == [(3, "555-0199")]

    record_return_events(store, calls(spark, RETURNS, item_return(1, 4, "2023-04-05")))
    release_items(store, DEFAULT_POLICY)
    change_rows = rows_of(
        store.read(RETURNED_LOANS), "loan_id", "old_return_date", "return_date"
    )
    assert change_rows == [(2, None, date(2023, 4, 5))]

    archive_and_delete_members(
        store,
        store.read(MEMBERS).filter(col("last_name").isin("Birch", "Elm")),
        cascade=True,
    )
    store.publish()
    assert sorted(collect_column(store.read(LOANS), "loan_id")) == [2, 5, 6]
    assert sorted(collect_column(store.read(FINES), "fine_id")) == [1, 4]
    assert rows_of(store.read(ARCHIVE), "member_id", "last_name") == [
        (1, "Birch"),
        (2, "Elm"),
    ]

    reopened_store = Store(spark, export, store.store_dir)
    register_applicants(
        reopened_store,
        calls(spark, APPLICATIONS, application(1, email_address="m5@example.org")),
    )
    assert sorted(collect_column(reopened_store.read(MEMBERS), "member_id")) == [
        1,
        3,
        4,
        6,
    ]


def test_member_deletion_is_atomic(spark, tmp_path):
    export = write_export(
        tmp_path,
        {**LIBRARY, ARCHIVE: [archived_member(1, email_address="M3@example.org ")]},
    )
    store = Store(spark, export)
    with pytest.raises(DeleteRejectedError, match="member 2 has loan"):
        archive_and_delete_members(
            store,
            filter_members_by_name(store.read(MEMBERS), last_name="Birch"),
            cascade=False,
        )
    with pytest.raises(DeleteRejectedError, match="email of member 3"):
        archive_and_delete_members(store, store.read(MEMBERS), cascade=True)
    assert not any(store.holds(table) for table in (MEMBERS, LOANS, FINES, ARCHIVE))
    assert rows_of(purge_impact_report(spark, export, "member_id IN (2, 3)")) == [
        (2, 2, 2, 2, Decimal("1.40"), False),
        (3, 1, 1, 0, 0, True),
    ]


def test_highest_member_id_is_not_reused_after_delete(spark, tmp_path):
    feeds = {
        MEMBER_CHANGES: [member_deletion(1, 5)],
        APPLICATIONS: [application(1, email_address="m5@example.org")],
    }
    assert rows_of(
        register_after_delete(spark, write_export(tmp_path, LIBRARY | feeds))
    ) == [(1, "accepted", 6)]


def test_insert_batch_casts_strings_assigns_keys_and_computes_fines(spark, export):
    store = Store(spark, export)
    schema = (
        "line int, member_id string, item_id int, loan_date string, due_date string"
    )
    batch_df = make_dataframe(
        spark,
        schema,
        [
            (2, "1", 3, "2023-03-01", "2023-04-01"),
            (1, " 4", 9, "2023-04-01", "2023-04-29"),
        ],
    )
    insert_batch(store, LOANS, batch_df, order=["line"])
    store.publish()
    assert rows_of(store.read(LOANS).filter("loan_id > 6")) == [
        (7, 4, 9, date(2023, 4, 1), date(2023, 4, 29), None, None, None),
        (8, 1, 3, date(2023, 3, 1), date(2023, 4, 1), None, 4, Decimal("0.40")),
    ]


@pytest.mark.parametrize(
    ("table", "valid_row", "flaw", "problem"),
    [
        (CATALOGUE, item(0), {"year_of_publication": "c1998"}, "doesn't convert"),
        (CATALOGUE, item(0), {"author": None}, "is missing"),
        (FINES, fine(0, 1, "1"), {"repayment_method": "Voucher"}, "too long"),
        (ARCHIVE, archived_member(0), {"email_address": "a@b"}, "malformed"),
        (MEMBERS, member(0), {"email_address": "M1@example.org"}, "is taken"),
        (LOANS, loan(0, 1, 1), {"item_id": 99}, "not in its parent table"),
    ],
)
def test_insert_batch_rejects_constraint_violations(
    spark, export, table, valid_row, flaw, problem
):
    store = Store(spark, export)
    batch_df = calls(spark, table, valid_row).withColumnRenamed(table.key, "line")
    with pytest.raises(InsertRejectedError, match=problem):
        insert_batch(
            store,
            table,
            batch_df.withColumns({name: lit(value) for name, value in flaw.items()}),
            ["line"],
        )
    assert not store.holds(table)
