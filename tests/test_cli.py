"""Test the command-line interface."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from duedesk.cli import build_parser, run
from duedesk.schemas import LOANS
from tests.rows import loan
from tests.support import rows_of, write_export


def test_passes_options_to_job_and_does_not_overwrite_output(spark, tmp_path):
    export = write_export(
        tmp_path / "export", {LOANS: [loan(1, 1, 1, due="2024-01-01")]}
    )
    output_dir = str(tmp_path / "out")
    options = [
        "--clock",
        "2024-01-11T09:00",
        "--daily-rate",
        "0.25",
        "--store-dir",
        str(tmp_path / "store"),
    ]
    args = build_parser().parse_args(
        ["assess_loans", export, *options, "--output", output_dir]
    )
    run(spark, args)
    assert (tmp_path / "store" / "versions" / "0000000001.json").exists()
    with pytest.raises(AnalysisException, match="already exists"):
        run(spark, args)
    assert rows_of(
        spark.read.parquet(output_dir), "overdue_days", "overdue_amount"
    ) == [(10, Decimal("2.5"))]


def test_clock_defaults_to_current_time():
    start_time = datetime.now().replace(microsecond=0)
    assert (
        start_time
        <= build_parser().parse_args(["overdue_days", "export"]).clock
        <= datetime.now()
    )


def test_option_types_match_job_parameters():
    parse = build_parser().parse_args
    assert parse(
        ["loan_count_on_date", "export", "--on-date", "2020-02-29"]
    ).on_date == date(2020, 2, 29)
    assert parse(
        ["assign_identity", "export", "--order", "due_date", "item_id"]
    ).order == ["due_date", "item_id"]
    assert parse(["loans_due_soon", "export", "--open-only"]).open_only is True
    assert (
        parse(
            ["stream_desk_visits", "export", "--files-per-batch", "2"]
        ).files_per_batch
        == 2
    )
