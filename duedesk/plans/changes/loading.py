"""Full-table reads, surrogate key assignment and publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)

from duedesk.operators.identity import assign_keys
from duedesk.operators.joins import union_all
from duedesk.plans.reports.routines import publish_routines
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import FINES, KEY, LOANS, STORED_TABLES, Table
from duedesk.session import map_concurrently
from duedesk.sources.namespace import quote_identifier
from duedesk.sources.store import Store
from duedesk.sources.tables import read_table


def profile_columns(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per input column with its null count and the table's row count and maximum key."""
    null_counts = [
        struct(
            lit(name).alias("column_name"), count_if(isnull(name)).alias("null_count")
        )
        for name in table.input_columns
    ]
    totals = df.agg(
        count("*").alias("row_count"),
        coalesce(F.max(table.key), lit(0)).cast(KEY).alias("last_key"),
        array(*null_counts).alias("nulls"),
    )
    return totals.select("row_count", "last_key", inline("nulls")).select(
        lit(table.name).alias("table_name"),
        "column_name",
        "row_count",
        "null_count",
        "last_key",
    )


def table_scan(
    spark: SparkSession, data_dir: str, table: str = FINES.name
) -> DataFrame:
    """Read one of the five stored tables in full, rejecting files that don't match its declared schema."""
    tables_by_name = {stored_table.name: stored_table for stored_table in STORED_TABLES}
    if table not in tables_by_name:
        raise ValueError(
            f"{table} is not one of the stored tables: {', '.join(tables_by_name)}"
        )
    return read_table(spark, data_dir, tables_by_name[table])


def assign_identity(
    spark: SparkSession,
    data_dir: str,
    order: Sequence[str] = ("loan_date", "loan_id"),
    last_key: int = 0,
) -> DataFrame:
    """Assign gap-free sequential keys to all loans in the given order, as required for an initial load.

    The last assigned key is stored under ``last_key`` in the column metadata of ``new_loan_id``.
    """
    columns = dict.fromkeys(["loan_id", "loan_date", *order])
    loans = read_table(spark, data_dir, LOANS).select(*columns)
    keyed = assign_keys(
        loans, "new_loan_id", list(dict.fromkeys([*order, "loan_id"])), last_key
    )
    new_key = col("new_loan_id").alias(
        "new_loan_id", metadata={"last_key": keyed.last_key}
    )
    return keyed.rows.select("loan_id", "loan_date", new_key)


def publish_tables(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    namespace: str | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Publish the five tables under one namespace and profile them as SQL users will read them.

    Also registers the loan history and the four functions. All ten SQL objects reflect every later job
    on the store. If the store has accumulated many batches, each table is compacted into one part.
    The namespace defaults to ``circulation``, or ``circulation_trial`` for a run without a store.
    """
    store = Store(spark, data_dir, store_dir)
    namespace = store.namespace = (
        namespace
        or store.namespace
        or ("circulation" if store_dir else "circulation_trial")
    )
    map_concurrently(spark, store.take_over, STORED_TABLES)
    store.compact()
    store.publish()
    publish_routines(spark, namespace, policy.today)
    return union_all(
        profile_columns(
            spark.table(f"{quote_identifier(namespace)}.{table.name}"), table
        )
        for table in STORED_TABLES
    )
