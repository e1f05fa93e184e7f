"""Test that key audits are exact over the full bigint range and shuffle few rows for consecutive keys."""

from __future__ import annotations

from duedesk.operators import constraints
from duedesk.schemas import FINES
from tests.support import make_dataframe, rows_of, get_shuffle_row_counts

EDGE_KEYS = [-(2**63), -65, -64, -1, 0, 63, 64, 2**40, 2**63 - 1]


def test_find_orphans_handles_negative_large_duplicate_and_null_keys(spark):
    child_rows = list(enumerate([*EDGE_KEYS, *EDGE_KEYS, None]))
    fines_df = make_dataframe(spark, "fine_id bigint, loan_id bigint", child_rows)
    for parent_keys in (EDGE_KEYS[::2], EDGE_KEYS[1::2]):
        loans_df = make_dataframe(
            spark,
            "loan_id bigint",
            [(key,) for key in [*parent_keys, *parent_keys, None]],
        )
        orphans = rows_of(
            constraints.find_orphans(fines_df, FINES, "loan_id", loans_df),
            "row_key",
            "missing_key",
        )
        assert orphans == [
            (fine_id, loan_id)
            for fine_id, loan_id in child_rows
            if loan_id not in [*parent_keys, None]
        ]


def test_find_orphans_does_not_shuffle_one_row_per_parent_key(spark):
    fines_df = make_dataframe(
        spark, "fine_id bigint, loan_id bigint", [(1, 5), (2, -5)]
    )
    loans_df = spark.range(6400).toDF("loan_id")
    assert (
        max(
            get_shuffle_row_counts(
                spark,
                lambda: constraints.find_orphans(fines_df, FINES, "loan_id", loans_df),
            )
        )
        < 200
    )


def test_find_invalid_keys_handles_negative_large_and_null_keys(spark):
    for duplicate_keys in (EDGE_KEYS[::2], EDGE_KEYS[1::2]):
        fines_df = make_dataframe(
            spark,
            "fine_id bigint",
            [(key,) for key in [*EDGE_KEYS, *duplicate_keys, None]],
        )
        invalid_keys = rows_of(
            constraints.find_invalid_keys(fines_df, FINES), "row_key", "row_count"
        )
        assert invalid_keys == [(None, 1), *((key, 2) for key in duplicate_keys)]


def test_find_invalid_keys_does_not_shuffle_one_row_per_valid_key(spark):
    fines_df = spark.range(6400).union(spark.range(1)).toDF("fine_id")
    invalid_keys_df = constraints.find_invalid_keys(fines_df, FINES)
    assert rows_of(invalid_keys_df) == [(FINES.name, 0, 2)]
    assert max(get_shuffle_row_counts(spark, lambda: invalid_keys_df)) < 200
