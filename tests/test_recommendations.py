"""Test selection of each member's top-ranked unborrowed items."""

from __future__ import annotations

from duedesk.plans.readership.recommendations import recommend_by_popularity
from duedesk.sources.scratch import materialise
from tests.support import make_dataframe, rows_of, get_shuffle_row_counts


def test_generates_rows_only_for_selected_ranks(spark):
    pairs = [
        (member_id, item_id)
        for member_id in range(10)
        for item_id in range(20)
        if item_id != member_id
    ]
    borrowed_df = materialise(
        make_dataframe(spark, "member_id bigint, item_id bigint", pairs)
    )
    catalogue_df = make_dataframe(
        spark, "item_id bigint", [(item_id,) for item_id in range(30)]
    )
    results = []

    def run_job():
        results.append(recommend_by_popularity(borrowed_df, catalogue_df, 3))
        return results[0]

    assert max(get_shuffle_row_counts(spark, run_job)) <= len(pairs)
    expected = [
        (member_id, rank, item_id)
        for member_id in range(10)
        for rank, item_id in enumerate((member_id, 20, 21), 1)
    ]
    assert rows_of(results[0], "member_id", "place", "item_id") == expected
