"""Table readers for read-only jobs, backed by an export or the latest version of a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duedesk.schemas import Table
from duedesk.session import map_concurrently
from duedesk.sources.exports import read_export
from duedesk.sources.manifest import Manifest, load_manifest


def read_tables(
    spark: SparkSession, data_dir: str, *tables: Table, version: int | None = None
) -> list[DataFrame]:
    """Read the input columns of each table from one consistent snapshot.

    ``data_dir`` is an export or a store. For a store, feeds and any tables it doesn't contain are
    read from the export it last ingested.
    """
    manifest = load_manifest(spark, data_dir, version) or Manifest(data_dir)

    def read(table: Table) -> DataFrame:
        if table.name in manifest.tables:
            return (
                manifest.tables[table.name]
                .read(spark, data_dir)
                .select(table.input_columns)
            )
        return read_export(spark, manifest.data_dir, table).select(table.input_columns)

    return map_concurrently(spark, read, tables)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read the input columns of one table or feed."""
    return read_tables(spark, data_dir, table)[0]
