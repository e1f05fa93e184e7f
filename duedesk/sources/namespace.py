"""Registration of published tables in the Spark catalog, so that SQL users can query them.

Each table is registered as a permanent view over its parts. Sessions cache a table's file listing,
but resolve a view on every query, so readers never need to refresh.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from duedesk.schemas import STORED_TABLES, Table
from duedesk.session import map_concurrently
from duedesk.sources import filesystem
from duedesk.sources.manifest import Manifest, StoredTable


def quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sync_namespace(spark: SparkSession, store_dir: str, manifest: Manifest) -> None:
    """Point the five ``<namespace>.<table>`` views at a published version, skipping those already up to date.

    Each view is replaced atomically in a single catalog operation, and dropping it deletes no data.
    The ``last_key`` property holds the last assigned key.
    """
    store_dir, namespace = filesystem.qualify_path(spark, store_dir), quote_identifier(
        manifest.namespace
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {_quote_literal(f'{store_dir}/namespace')}"
    )

    def sync_view(table: Table) -> None:
        view = f"{namespace}.{table.name}"
        stored_table = manifest.tables[table.name]
        state = {
            "last_key": str(manifest.last_keys[table.name]),
            "last_part": stored_table.paths[-1],
        }
        if spark.catalog.tableExists(view) and state.items() <= set(
            spark.sql(f"SHOW TBLPROPERTIES {view}").collect()
        ):
            return
        properties = ", ".join(f"'{key}' = '{value}'" for key, value in state.items())
        select_sql = _build_select_sql(
            stored_table, f"{store_dir}/tables/{table.name}", table
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ({properties}) AS {select_sql}"
        )

    map_concurrently(spark, sync_view, STORED_TABLES)


def _build_select_sql(stored_table: StoredTable, table_dir: str, table: Table) -> str:
    """Build the SQL query equivalent to ``StoredTable.read``."""
    select = f"SELECT {', '.join(table.columns)} FROM"
    sql = ""
    for keys, paths in stored_table.layers():
        parts = ",".join(path.rpartition("/")[2] for path in paths)
        source = "parquet." + quote_identifier(f"{table_dir}/{{{parts}}}")
        if keys:
            sql = f"{select} ({sql}) LEFT ANTI JOIN {source} USING ({', '.join(keys)})"
        else:
            sql = f"{sql} UNION ALL {select} {source}" if sql else f"{select} {source}"
    return sql
