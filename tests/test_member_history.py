"""Test member loan history on skewed data, where one member has most of the loans."""

from __future__ import annotations

from duedesk.plans.reports.history import member_loan_history
from duedesk.schemas import CATALOGUE, FINES, LOANS, MEMBERS
from tests.rows import fine, item, loan, member
from tests.support import assert_matches_sql, get_shuffle_row_counts, write_export


def test_loans_are_shuffled_once_per_join_key(spark, tmp_path):
    loans = [loan(key, 3 if key % 3 else key % 20, key % 7) for key in range(600)]
    fines = [fine(1, 4, "2.50", "1.00"), fine(2, 4, "1.00"), fine(3, 9, "0.10", "0.30")]
    tables = {
        LOANS: loans,
        FINES: fines,
        MEMBERS: map(member, range(15)),
        CATALOGUE: map(item, range(5)),
    }
    export = write_export(tmp_path, tables)
    assert (
        get_shuffle_row_counts(spark, lambda: member_loan_history(spark, export)).count(
            len(loans)
        )
        == 3
    )
    assert_matches_sql(
        member_loan_history(spark, export), "member_loan_history", export
    )
