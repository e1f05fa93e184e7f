"""Readers for an export: a directory with one ``<table>.parquet`` file or directory per table and feed."""

from __future__ import annotations

from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from duedesk.functions.columns import any_of
from duedesk.schemas import (
    BYTES,
    DATE,
    BOOLEAN,
    INT,
    KEY,
    MONEY,
    TEXT,
    TIMESTAMP,
    Table,
)

# An extreme sentinel value per type, used as the default for a column that is missing from a file.
_SENTINEL_DEFAULTS = {
    KEY: "-9223372036854775807L",
    INT: "-2147483647",
    TEXT: "'\U0010ffff'",
    DATE: "DATE '9999-12-29'",
    MONEY: "-899999999999999.9998BD",
}
# Spark doesn't use Parquet statistics for these types, so they are scanned separately.
_SCANNED_SENTINEL_DEFAULTS = {
    BYTES: "''",
    TIMESTAMP: "TIMESTAMP_NTZ '9999-12-29 00:00:00'",
}


class SchemaMismatchError(ValueError):
    """Raised when a file is missing a declared column or stores it with a different type."""


def read_export(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table or feed with its declared schema. Derived columns that the export omits are null.

    Raises SchemaMismatchError if any file doesn't match. Multi-file exports are validated on the executors.
    """
    path = f"{data_dir}/{table.name}.parquet"
    df = spark.read.schema(table.schema).parquet(path)
    # Keep the file list in the JVM rather than copying it to Python.
    files = df._jdf.inputFiles()
    if len(files) > 0:
        _check_file(spark, files[0], table)
    if len(files) > 1:
        physical_table = Table(
            table.name,
            tuple(field for field in table.fields if f"/{field.name}=" not in files[0]),
        )
        _check_all_types(spark, path, physical_table)
        for candidate in _find_missing_column_candidates(
            spark, path, physical_table
        ).toLocalIterator():
            _check_file(spark, candidate.file, table)
    return df


def read_feed_stream(
    spark: SparkSession, data_dir: str, feed: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a feed as a stream with its declared schema, oldest file first. Existing files are validated up front."""
    reader = spark.readStream.schema(read_export(spark, data_dir, feed).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips files a week older than the newest, but late-arriving files must still be processed.
    reader = reader.option("maxFileAge", "36500d")
    # The file source requires a directory or a glob. This glob matches the feed as either a file or a directory.
    return reader.parquet(f"{data_dir}/{{{feed.name}.parquet}}")


def _check_file(spark: SparkSession, uri: str, table: Table) -> None:
    _check_schema(spark.read.parquet(unquote(uri)).schema, unquote(uri), table)


def _check_all_types(spark: SparkSession, path: str, table: Table) -> None:
    """Validate column types across all files. Schema merging reads every footer and fails on conflicting types."""
    try:
        merged_schema = spark.read.parquet(path, mergeSchema=True).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatchError(
            f"the files in {path} give a column of {table.name} different types"
        ) from error
    _check_schema(merged_schema, path, table)


def _find_missing_column_candidates(
    spark: SparkSession, path: str, table: Table
) -> DataFrame:
    """Return every non-empty ``file`` that is missing an input column, with rare false positives.

    Schema merging hides such files, but Spark fills a missing column with its default value, so
    filtering on sentinel defaults finds them. Valid files are skipped using their footer statistics;
    only their timestamp, binary and boolean columns are scanned.
    """

    def scan_for_defaults(defaults: dict) -> DataFrame:
        fields = [
            field
            for field in table.fields
            if not field.derived and field.type in defaults
        ]
        # Spark cannot fill in a binary default, but it can read a binary column as a string.
        schema = [
            StructField(
                col.name,
                TEXT if col.type == BYTES else col.type,
                True,
                {"EXISTS_DEFAULT": defaults[col.type]},
            )
            for col in fields
        ]
        matches_default = any_of(
            F.col(field.name) == expr(defaults[field.type]) for field in fields
        )
        df = spark.read.schema(StructType(schema)).parquet(path).filter(matches_default)
        return df.select(F.col("_metadata.file_path").alias("file"))

    candidates = scan_for_defaults(_SENTINEL_DEFAULTS).union(
        scan_for_defaults(_SCANNED_SENTINEL_DEFAULTS)
    )
    if any(field.type == BOOLEAN for field in table.fields):
        # Booleans have no spare sentinel value, so try both defaults: a missing column matches every row each time.
        match_counts = [
            scan_for_defaults({BOOLEAN: value}).groupBy("file").count()
            for value in ("true", "false")
        ]
        candidates = candidates.union(DataFrame.intersect(*match_counts).select("file"))
    return candidates.distinct()


def _check_schema(schema: StructType, path: str, table: Table) -> None:
    actual_types = {field.name: field.dataType for field in schema}
    errors = []
    for field in table.fields:
        if field.name not in actual_types:
            # Partition columns are stored in the directory name rather than in the file.
            if not field.derived and f"/{field.name}=" not in path:
                errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.type:
            actual = actual_types[field.name].simpleString()
            expected = field.type.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatchError(
            f"{path} does not match the schema of {table.name}: {'; '.join(errors)}"
        )
