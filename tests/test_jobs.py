"""Check every job's result and physical plans on realistic, edge-case and empty data."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter

from duedesk.jobs import JOBS
from duedesk.plain_sql import has_plain_sql
from tests.support import assert_matches_sql, get_physical_plan, run_selected

# Matches Cartesian products, nested loop joins, Python UDFs and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|windowspecdefinition\([^,]* (ASC|DESC)"
)


@pytest.fixture(
    scope="module", params=["small_export", "awkward_export", "empty_export"]
)
def checks(request, spark):
    data_dir = request.getfixturevalue(request.param)

    def check_job(name):
        result_df = JOBS[name](spark, data_dir)
        assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(result_df))
        if has_plain_sql(name):
            assert_matches_sql(result_df, name, data_dir)
        else:
            assert bool(result_df.collect()) == (request.param != "empty_export")

    def check_plan_and_write(writer, *args, **kwargs):
        assert not UNSCALABLE_PLAN_PATTERN.search(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    original_write = DataFrameWriter.parquet
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        return run_selected(request, check_job)


@pytest.mark.parametrize("name", JOBS)
def test_job(checks, name):
    checks[name].result()
