"""Test the loan history view published to a namespace."""

from __future__ import annotations

from duedesk.plans.changes.loading import publish_tables
from duedesk.schemas import CATALOGUE, FINES, LOANS
from tests.rows import fine, item, loan
from tests.support import get_shuffle_row_counts, write_export


def test_loans_without_fines_are_excluded_from_shuffle_and_result(spark, tmp_path):
    fined_loan_ids = [-64, -1, 5, 5, 63, 2**50]
    colliding_loan_id = 5 + 2**40
    loans = [
        loan(key, 1, 1) for key in {*range(1000), *fined_loan_ids, colliding_loan_id}
    ]
    fines = [
        fine(fine_id, loan_id, "1.00")
        for fine_id, loan_id in enumerate([*fined_loan_ids, 7 + 2**40])
    ]
    export = write_export(
        tmp_path / "export", {LOANS: loans, FINES: fines, CATALOGUE: [item(1)]}
    )
    publish_tables(spark, export, str(tmp_path / "store"), "few_fines")
    assert (
        max(
            get_shuffle_row_counts(spark, lambda: spark.table("few_fines.loan_history"))
        )
        < 20
    )
    assert [
        row.loan_id for row in spark.table("few_fines.loan_history").collect()
    ] == fined_loan_ids
