"""Test helpers for comparing DataFrames with DuckDB results and building small exports."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from duedesk.plain_sql import load_plain_sql
from duedesk.schemas import TABLES, Table

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "blob": "binary",
}
_BASE_FILE_MTIME = 1_680_000_000


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def query(data_dir: str | Path, sql: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(
        map(tuple, (frame.select(*columns) if columns else frame).collect())
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a small tolerance."""
    if len(actual) == len(expected) and any(
        isinstance(value, float) for row in expected for value in row
    ):
        for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
            approx_row = tuple(
                pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
                for value in expected_row
            )
            assert actual_row == approx_row
        return
    actual_counts = Counter(actual)
    expected_counts = Counter(expected)
    extra = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_sql(frame: DataFrame, query_name: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the named plain SQL query."""
    expected = connect(data_dir).sql(load_plain_sql(query_name))
    types = [
        _SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert frame.dtypes == list(zip(expected.columns, types))
    assert_same_rows([tuple(row) for row in frame.collect()], expected.fetchall())


def to_arrow(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    schema = to_arrow_schema(table.schema)
    return pa.Table.from_pylist(
        list(rows), pa.schema([schema.field(name) for name in table.input_columns])
    )


def write_export(
    export_dir: Path,
    tables: Mapping[Table, Iterable[Mapping]],
    live: Sequence[Table] = (),
) -> str:
    """Write a Parquet export. Omitted tables are empty; ``live`` feeds are directories for ``append_feed_file``."""
    export_dir.mkdir(parents=True, exist_ok=True)
    for table in TABLES.values():
        if table in live:
            (export_dir / f"{table.name}.parquet").mkdir()
        else:
            pq.write_table(
                to_arrow(table, tables.get(table, [])),
                export_dir / f"{table.name}.parquet",
            )
    return str(export_dir)


def append_feed_file(data_dir: str, feed: Table, rows: Iterable[Mapping]) -> None:
    """Add a Parquet file to a feed directory. Modification times increase by one second per file."""
    feed_dir = Path(data_dir, f"{feed.name}.parquet")
    file_index = len(list(feed_dir.iterdir()))
    path = feed_dir / f"delivery-{file_index}.parquet"
    pq.write_table(to_arrow(feed, rows), path)
    os.utime(path, (_BASE_FILE_MTIME + file_index,) * 2)


def split_into_batches(
    rows: Sequence[Mapping], num_batches: int
) -> list[Sequence[Mapping]]:
    batch_size = -(-len(rows) // num_batches)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame through Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan. After an action on the DataFrame, this is the final executed plan."""
    return (
        frame._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> list[int]:
    """Return the row count of each shuffle in a job's writes and result, with automatic broadcast joins disabled."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def visit(node) -> None:
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        if node_type == "AdaptiveSparkPlanExec":
            visit(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            visit(node.plan())
        for index in range(node.children().size()):
            visit(node.children().apply(index))

    def record_shuffle_metrics(df: DataFrame) -> None:
        df.collect()
        visit(df._jdf.queryExecution().executedPlan())

    def instrumented_write(writer, *args, **kwargs) -> None:
        record_shuffle_metrics(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(DataFrameWriter, "parquet", instrumented_write)
        record_shuffle_metrics(job())
    return row_counts


def run_selected(
    request: pytest.FixtureRequest, check: Callable[[str], object]
) -> dict[str, Future]:
    """Run ``check(name)`` for each selected test in the module that has a ``name`` parameter.

    Spark scheduling overhead dominates on small data, so running a few jobs concurrently saves minutes.
    """
    tests = (
        test
        for test in request.session.items
        if test.module is request.module and hasattr(test, "callspec")
    )
    names = dict.fromkeys(
        test.callspec.params["name"] for test in tests if "name" in test.callspec.params
    )
    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(check, name) for name in names}
