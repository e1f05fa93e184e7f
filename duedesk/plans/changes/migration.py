"""Migrate a full export into an empty store, assigning new surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from duedesk.functions.text import folded, malformed_email
from duedesk.operators.constraints import exceeds_width
from duedesk.operators.identity import assign_keys
from duedesk.operators.joins import union_all
from duedesk.schemas import (
    ARCHIVE,
    CATALOGUE,
    FINES,
    KEY,
    LOANS,
    MEMBERS,
    STORED_TABLES,
    Table,
)
from duedesk.session import map_concurrently
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store

# One row per exported row, with its outcome and its new keys.
KEY_MAP = "migration_key_map"

LOADED = "loaded"
_FOREIGN_KEYS = ("member_id", "item_id", "loan_id")


def rejects_table_name(table: Table) -> str:
    """Return the name of the table that stores rejected rows and their ``reason``."""
    return f"{table.name}_migration_refusals"


def validate_migration(
    df: DataFrame, table: Table, key_maps: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add an ``outcome`` and, for each foreign key, a ``new_<column>`` holding the parent's new key."""
    reject_reason = when(exceeds_width(table), "too_long")
    for column, parent in table.parents.items():
        df = df.join(
            key_maps[parent].select("old_key", "new_key").toDF(column, f"new_{column}"),
            column,
            "left",
        )
        reject_reason = reject_reason.when(isnull(f"new_{column}"), "no_parent")
    if "email_address" in table.columns:
        reject_reason = reject_reason.when(
            malformed_email("email_address"), "bad_email"
        )
        email_owners = (
            df.filter(reject_reason.isNull())
            .groupBy(folded("email_address"))
            .agg(F.min(table.key).alias(table.key))
        )
        df = df.join(
            email_owners.select(table.key, lit(True).alias("owns_email")),
            table.key,
            "left",
        )
        reject_reason = reject_reason.when(isnull("owns_email"), "email_taken")
    return df.withColumn("outcome", reject_reason.otherwise(LOADED)).drop("owns_email")


def migrate_table(
    store: Store, key_maps: Mapping[Table, DataFrame], table: Table
) -> DataFrame:
    """Stage a table's valid rows with new keys starting at 1 and remapped foreign keys; return its key map."""
    is_loaded = col("outcome") == LOADED
    validated = materialise(validate_migration(store.exported(table), table, key_maps))
    key_assignment = assign_keys(validated, "new_key", [table.key], where=is_loaded)
    keyed = materialise(key_assignment.rows)
    remapped_keys = {table.key: col("new_key")} | {
        column: col(f"new_{column}") for column in table.parents
    }
    store.replace(
        table,
        keyed.filter(is_loaded).withColumns(remapped_keys),
        last_key=key_assignment.last_key,
    )
    store.replace(
        rejects_table_name(table),
        keyed.filter(~is_loaded).select(*table.columns, col("outcome").alias("reason")),
    )
    foreign_key_columns = (
        (
            when(is_loaded, col(f"new_{name}"))
            if name in table.parents
            else lit(None).cast(KEY)
        ).alias(f"new_{name}")
        for name in _FOREIGN_KEYS
    )
    source_columns = lit(table.name).alias("table_name"), col(table.key).alias(
        "old_key"
    )
    return keyed.select(*source_columns, "outcome", "new_key", *foreign_key_columns)


def migrate_database(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Migrate a full export into an empty store with new keys, rejecting rows that violate a constraint.

    Rerunning is a no-op. Raises ValueError if the store was populated by anything other than this migration.
    """
    store = Store(spark, data_dir, store_dir)
    if not store.holds(KEY_MAP):
        if any(map(store.holds, STORED_TABLES)):
            raise ValueError(f"{store.store_dir} already holds tables")
        key_maps = {}
        for tables in ((MEMBERS, CATALOGUE, ARCHIVE), (LOANS,), (FINES,)):
            key_maps |= dict(
                zip(
                    tables,
                    map_concurrently(
                        spark, partial(migrate_table, store, key_maps), tables
                    ),
                )
            )
        store.replace(KEY_MAP, union_all(key_maps.values()))
        store.publish()
    return store.read(KEY_MAP)
