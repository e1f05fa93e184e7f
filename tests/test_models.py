"""Evaluate models on held-out data and check for leakage: changing that data must not change the predictions."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from duedesk.jobs import JOBS
from duedesk.plain_sql import load_plain_sql
from duedesk.schemas import CATALOGUE, LOANS, STORED_TABLES
from duedesk.sources.store import Store
from tests.rows import item, loan
from tests.support import connect, sort_rows, query, rows_of, write_export

HELD_OUT_LOAN_FILTER = (
    "loan_id IN (SELECT loan_id FROM loans WHERE loan_date >= DATE '2022-07-01')"
)

# Job name -> (published name, minimum ROC AUC, column replacements that must not affect predictions).
CLASSIFIERS = {
    "late_return_model": (
        "late_returns",
        0.66,
        {
            "loans": f"if({HELD_OUT_LOAN_FILTER}, NULL, return_date) AS return_date",
            "catalogue": "'Lost' AS current_status, added_date AS lost_or_removed_date",
        },
    ),
    "fine_repayment_model": (
        "fine_settlements",
        0.62,
        {
            "fine_repayments": f"if({HELD_OUT_LOAN_FILTER}, fine_owed, amount_repaid) AS amount_repaid, '' AS repayment_method"
        },
    ),
    "member_lapse_model": (
        "member_lapses",
        0.66,
        {
            "loans": "if(loan_date >= DATE '2022-04-05', 1, member_id) AS member_id, NULL::DATE AS return_date",
            "members": "NULL::DATE AS membership_end_date",
        },
    ),
}


def copy_export_with_replacements(export, output_dir, replacements):
    output_dir.mkdir()
    for table in STORED_TABLES:
        replace_clause = (
            f"REPLACE ({replacements[table.name]})"
            if table.name in replacements
            else ""
        )
        connect(export).execute(
            f"COPY (SELECT * {replace_clause} FROM {table.name}) TO '{output_dir}/{table.name}.parquet'"
        )
    return str(output_dir)


def read_published_table(spark, export, store_dir, name):
    return Store(spark, export, str(store_dir)).read(name)


@pytest.mark.parametrize("job", CLASSIFIERS)
def test_classifier_meets_quality_thresholds_without_leakage(
    spark, medium_export, tmp_path, job
):
    name, min_auc, replacements = CLASSIFIERS[job]
    keys, labels, probabilities = map(
        np.array, zip(*rows_of(JOBS[job](spark, medium_export, str(tmp_path))))
    )
    auc = (np.sign(probabilities[labels, None] - probabilities[~labels]).mean() + 1) / 2
    assert (
        len(set(keys)) == len(keys)
        and 0 <= probabilities.min()
        and probabilities.max() <= 1
    )
    assert auc >= min_auc and abs(probabilities.mean() - labels.mean()) <= 0.05

    report = read_published_table(
        spark, medium_export, tmp_path, f"{name}_quality"
    ).first()
    assert (report.cases, report.area_under_roc) == (
        len(keys),
        pytest.approx(auc, abs=1e-3),
    )

    rerun_rows = rows_of(
        JOBS[job](
            spark,
            copy_export_with_replacements(
                medium_export, tmp_path / "altered", replacements
            ),
        )
    )
    assert [row[1] for row in rerun_rows] != list(labels)
    assert [row[2] for row in rerun_rows] == pytest.approx(probabilities, abs=1e-12)


def test_forecast_beats_mean_baseline_without_leakage(spark, large_export, tmp_path):
    rows = rows_of(JOBS["loan_demand_forecast"](spark, large_export, str(tmp_path)))
    per_type_sql = "SELECT lower(rtrim(item_type, ' ')), {} FROM loans JOIN catalogue USING (item_id) GROUP BY ALL"
    recent_mean_sql = (
        "count(*) FILTER (DATE '2023-03-08' - loan_date BETWEEN 1 AND 28) / 28"
    )
    baseline = dict(query(large_export, per_type_sql.format(recent_mean_sql)))
    actual = {
        (item_type, day): count
        for item_type, day, count in query(
            large_export, per_type_sql.format("loan_date, count(*)")
        )
    }
    assert len(rows) == 28 * len(baseline) and all(
        row[2] == actual.get(row[:2], 0) and row[3] >= 0 for row in rows
    )
    error_ratio = sum((row[3] - row[2]) ** 2 for row in rows) / sum(
        (baseline[row[0]] - row[2]) ** 2 for row in rows
    )
    assert error_ratio <= 0.5
    assert read_published_table(
        spark, large_export, tmp_path, "loan_demand_quality"
    ).first().error_ratio == pytest.approx(error_ratio)

    replacements = {"loans": "least(loan_date, DATE '2023-03-08') AS loan_date"}
    altered_export = copy_export_with_replacements(
        large_export, tmp_path / "altered", replacements
    )
    assert [
        row[3] for row in rows_of(JOBS["loan_demand_forecast"](spark, altered_export))
    ] == [row[3] for row in rows]


def test_segments_are_compact_and_assign_members_to_nearest_centroid(
    spark, medium_export, tmp_path
):
    result_df = JOBS["member_segments"](spark, medium_export, str(tmp_path))
    _, loan_counts, lateness, idle_time, segments = map(
        np.array, zip(*rows_of(result_df))
    )
    points = np.column_stack([np.log(loan_counts), lateness, idle_time])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    distances = np.column_stack(
        [
            ((points - points[segments == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(5)
        ]
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert distances[np.arange(len(points)), segments].sum() <= 0.45 * (points**2).sum()
    centroids_df = read_published_table(
        spark, medium_export, tmp_path, "member_segment_centres"
    )
    assert rows_of(centroids_df, "segment", "members") == list(
        enumerate(np.bincount(segments))
    )


@pytest.mark.parametrize("kinds", [1, 2])
def test_members_with_identical_features_share_a_segment(spark, tmp_path, kinds):
    export = write_export(
        tmp_path,
        {LOANS: [loan(key, key, 1, f"{2022 - key % kinds}-01-01") for key in range(7)]},
    )
    segments = rows_of(JOBS["member_segments"](spark, export), "member_id", "segment")
    assert segments == [(key, key % kinds) for key in range(7)]


def test_recommendations_exclude_borrowed_items_and_beat_popularity_baseline(
    spark, medium_export, tmp_path
):
    train_items = defaultdict(set)
    held_out_items = defaultdict(set)
    recs_by_member = defaultdict(list)
    borrower_counts = defaultdict(int)
    sql = "SELECT DISTINCT member_id, item_id, loan_date < DATE '2022-07-01' FROM loans"
    for member_id, item_id, is_train in query(medium_export, sql):
        (train_items if is_train else held_out_items)[member_id].add(item_id)
        borrower_counts[item_id] += is_train
    catalogue_ids = {
        key for (key,) in query(medium_export, "SELECT item_id FROM catalogue")
    }
    items_by_popularity = sorted(
        catalogue_ids, key=lambda key: (-borrower_counts[key], key)
    )
    for member_id, *recommendation in rows_of(
        JOBS["item_recommendations"](spark, medium_export, str(tmp_path))
    ):
        recs_by_member[member_id].append(recommendation)

    assert recs_by_member.keys() == train_items.keys()
    hits = baseline_hits = 0
    for member_id, recommendations in recs_by_member.items():
        ranks, items, scores = zip(*recommendations)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(set(items) & catalogue_ids - train_items[member_id]) == 10
        hits += bool(held_out_items[member_id] & set(items))
        unborrowed_items = [
            key for key in items_by_popularity if key not in train_items[member_id]
        ]
        baseline_hits += bool(held_out_items[member_id] & set(unborrowed_items[:10]))
    assert hits > 3 * baseline_hits
    report_df = read_published_table(
        spark, medium_export, tmp_path, "item_recommendations_quality"
    )
    assert rows_of(report_df) == [(len(train_items), hits, baseline_hits)]


def test_recommends_remaining_items_when_member_has_borrowed_almost_all(
    spark, tmp_path
):
    loans = [
        loan(key, 1, key, "2020-01-01") for key in range(2500) if key not in (5, 2400)
    ]
    export = write_export(tmp_path, {CATALOGUE: map(item, range(2500)), LOANS: loans})
    assert rows_of(JOBS["item_recommendations"](spark, export), "place", "item_id") == [
        (1, 5),
        (2, 2400),
    ]


def test_borrower_estimates_are_within_five_percent(spark, large_export):
    estimates = rows_of(JOBS["approx_active_borrowers"](spark, large_export))
    exact = sort_rows(query(large_export, load_plain_sql("exact_active_borrowers")))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3:] for row in estimates] == [
        pytest.approx(row[3:], rel=0.05, abs=2) for row in exact
    ]
