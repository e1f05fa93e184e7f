"""Test audits and reports against hand-computed results for a small library dataset, as of 2023-04-05.

All people and titles are fictitious.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from duedesk import schemas
from duedesk.jobs import JOBS
from tests.rows import (
    application,
    archived_member,
    checkout,
    day,
    member_deletion,
    fine,
    item,
    loan,
    member,
    fine_posting,
    update,
)
from tests.support import rows_of, run_selected, write_export

BLUE_MILL = {
    "item_title": "Blue Mill",
    "author": "A. One & B. Two",
    "isbn": "123456789X",
    "year_of_publication": 2001,
}
CLUE = dict(
    item_title="Clue",
    item_type="DVD",
    author="a. one",
    isbn="1-23456789-x",
    year_of_publication=2005,
)
SEARCHES = ["[bc]lue", "[BC]LUE", "____%_", "["]
LIBRARY = {
    schemas.MEMBERS: [
        member(
            1,
            last_name="Ash",
            telephone_number="555 0101 22",
            membership_start_date=day("2022-12-15"),
        ),
        member(
            2,
            last_name="Birch",
            city="SAMPLETON ",
            telephone_number="(555) 010-122",
            membership_start_date=day("2022-12-01"),
            membership_end_date=day("2023-03-31"),
        ),
        member(3, email_address="bad@mail"),
    ],
    schemas.ARCHIVE: [
        archived_member(
            1, email_address="M2@example.org ", membership_end_date=day("2022-11-21")
        )
    ],
    schemas.CATALOGUE: [
        item(1, **BLUE_MILL, added_date=day("2023-03-26"), current_status="On Loan"),
        item(
            2,
            **CLUE,
            added_date=day("2023-04-03"),
            current_status="lost ",
            lost_or_removed_date=day("2023-04-04"),
        ),
        item(3, item_title="Old", added_date=day("2021-04-01")),
    ],
    schemas.LOANS: [
        loan(1, 1, 1, "2023-04-01", "2023-04-02", "2023-04-04"),
        loan(2, 2, 1, "2023-04-03", "2023-04-04"),
        loan(3, 1, 2, "2023-04-02", "2023-04-08"),
        loan(4, 9, 2, "2023-04-05", "2023-04-04", "2023-04-05"),
    ],
    schemas.FINES: [
        fine(
            1,
            1,
            "0.20",
            "0.05",
            date_of_repayment=datetime(2023, 4, 4, 10),
            repayment_method="Cash",
        ),
        fine(2, 3, "1.00"),
        fine(
            3,
            77,
            "0.50",
            "0.50",
            date_of_repayment=datetime(2023, 4, 5, 10),
            repayment_method="cash ",
        ),
    ],
    schemas.APPLICATIONS: 2
    * [application(1, city=None, email_address="m1@example.org")],
    schemas.MEMBER_CHANGES: [
        update(1, 1, "x" * 49 + "\U0001f319"),
        member_deletion(2, 2),
    ],
    schemas.CHECKOUTS: [checkout(1, 1, 8)],
    schemas.POSTINGS: [fine_posting(1, 1, None)],
    schemas.REQUESTS: [
        {"request_id": 1, "request_kind": "date", "on_date": day("2023-04-01")},
        {"request_id": 2, "request_kind": "date"},
        *(
            {"request_id": key, "request_kind": "title", "search_text": text}
            for key, text in enumerate(SEARCHES, 3)
        ),
    ],
}

# Expected output per job: one pipe-delimited string per row, with ~ for null.
EXPECTED = {
    "check_not_null": ["fine_postings|1|fine_owed", "member_applications|1|city"],
    "check_lengths": ["member_changes|1|last_name|51|50"],
    "check_primary_key": ["member_applications|1|2"],
    "check_unique_email": [
        "archived_members|m2@example.org|2|1",
        "members|m1@example.org|2|1",
    ],
    "check_email_format": ["members|3|bad@mail"],
    "check_foreign_keys": [
        "checkouts|item_id|1|8",
        "fine_repayments|loan_id|3|77",
        "loans|member_id|4|9",
    ],
    "outstanding_balances": ["1|1|0.2|0.05|0.15", "2|3|1|~|1", "3|77|0.5|0.5|0"],
    "loan_counts_for_dates": ["1|2023-04-01|1", "2|~|0"],
    "catalogue_search_requests": [
        "[|0|0|~|~|~",
        "[BC]LUE|1|2|2|Clue|2005",
        "[BC]LUE|2|2|1|Blue Mill|2001",
        "[bc]lue|1|2|2|Clue|2005",
        "[bc]lue|2|2|1|Blue Mill|2001",
        "____%_|1|1|1|Blue Mill|2001",
    ],
    "approx_frequent_searches": ["[|1", "[bc]lue|2", "____%_|1"],
    "loan_date_anomalies": [
        "2|after_membership|3",
        "3|before_added|1",
        "4|after_withdrawal|1",
        "4|due_before_loan|1",
    ],
    "overlapping_loans": ["2|1|2023-04-03|1", "4|2|2023-04-05|1"],
    "fine_reconciliation": [
        "2|0.1|0|0|-0.1|not_charged",
        "3|0|1|1|1|not_late",
        "4|0.1|0|0|-0.1|not_charged",
    ],
    "member_account_summary": [
        "1|2|2|1|0|1|2023-04-02|1.2|0.05|1.15",
        "2|1|1|1|1|0|2023-04-03|0|0|0",
        "3|0|0|0|0|0|~|0|0|0",
    ],
    "overdue_notices": ["2|m2@example.org|(555) 010-122|1|0.1|2|1|Blue Mill"],
    "fine_ageing": ["sampleton|0-30|2|1|1.15"],
    "member_fine_ledger": [
        "1|charge|1|2023-04-02|0.2|0.2",
        "1|repayment|1|2023-04-04|-0.05|0.15",
        "2|charge|1|2023-04-08|1|1.15",
    ],
    "repayment_takings": ["2023-04-04|cash|1|0.05|0.05", "2023-04-05|cash|1|0.5|0.55"],
    "top_items": ["2023|book|1|1|Blue Mill|2|2", "2023|dvd|1|2|Clue|2|2"],
    "top_authors": ["2023|1|a. one|4|2", "2023|2|b. two|2|1"],
    "item_utilisation": ["1|10|4|4|0.4", "2|1|1|1|1.0", "3|734|0|0|0.0"],
    "idle_stock": ["3|Old|0|~|734"],
    "lost_item_last_borrower": ["2|2023-04-04|3|1|2023-04-02|True|m1@example.org"],
    "member_cohort_retention": ["2022-12-01|4|2|2|1.0"],
    "rejoined_members": ["1|2|True|False|10"],
    "linked_member_groups": ["1|1|2", "2|1|2", "3|3|1"],
    "catalogue_work_groups": ["1|1|2|4", "2|1|2|4", "3|3|1|0"],
    "member_loan_history": [
        "1|1|Ash|Blue Mill|2023-04-01|2023-04-04|1|~|0.2|0.15",
        "2|2|Birch|Blue Mill|2023-04-03|~|1|~|0|0",
        "3|1|Ash|Clue|2023-04-02|~|2|1|1|1",
        "4|9|~|Clue|2023-04-05|2023-04-05|1|~|0|0",
    ],
    "circulation_rollup": [
        "0|~|~|~|4|3|3|0.4",
        "1|2023|~|~|4|3|3|0.4",
        "2|2023|book|~|2|2|2|0.3",
        "2|2023|dvd|~|2|2|1|0.1",
        "3|2023|book|sampleton|2|2|2|0.3",
        "3|2023|dvd|~|1|1|1|0.1",
        "3|2023|dvd|sampleton|1|1|0|0",
    ],
    "daily_loans_out": [
        "2023-04-01|1|0|1|0",
        "2023-04-02|1|0|2|0",
        "2023-04-03|1|0|3|1",
        "2023-04-04|0|1|2|0",
        "2023-04-05|1|1|2|1",
    ],
    "approx_loan_length_quantiles": ["2023|book|1|3|3|3", "2023|dvd|1|0|0|0"],
}


def as_text(value):
    return (
        "~"
        if value is None
        else f"{value.normalize():f}" if isinstance(value, Decimal) else str(value)
    )


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("by-hand"), LIBRARY)


@pytest.fixture(scope="module")
def results(request, spark, export):
    return run_selected(request, lambda name: rows_of(JOBS[name](spark, export)))


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert ["|".join(map(as_text, row)) for row in results[name].result()] == EXPECTED[
        name
    ]


def test_integrity_report_counts_expected_violations(spark, export):
    report = rows_of(JOBS["integrity_report"](spark, export))
    audit_names = (name for name in EXPECTED if name.startswith("check_"))
    violations = sorted(
        (name, row.split("|")[0], 1, False)
        for name in audit_names
        for row in EXPECTED[name]
    )
    assert (
        len(report) == 28
        and [row for row in report if row[2:] != (0, True)] == violations
    )
