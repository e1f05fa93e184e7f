"""Restore referential integrity across tables that were exported independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from duedesk.operators.joins import union_all
from duedesk.schemas import CATALOGUE, FINES, LOANS, MEMBERS, Table
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store


def quarantine_table_name(table: Table) -> str:
    """Return the name of the table that stores rows quarantined from ``table`` and their ``reason``."""
    return f"quarantined_{table.name}"


def find_orphaned_loans(
    loans: DataFrame, members: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return loans that reference a missing member or item, with a ``reason`` column."""
    reason = when(isnull("member_known"), "unknown_member").when(
        isnull("item_known"), "unknown_item"
    )
    return (
        loans.join(
            members.select("member_id", lit(True).alias("member_known")),
            "member_id",
            "left",
        )
        .join(
            catalogue.select("item_id", lit(True).alias("item_known")),
            "item_id",
            "left",
        )
        .select(*loans.columns, reason.alias("reason"))
        .filter(isnotnull("reason"))
    )


def find_orphaned_fines(
    fines: DataFrame, loans: DataFrame, orphaned_loans: DataFrame
) -> DataFrame:
    """Return fines whose loan is missing or in ``orphaned_loans``, with a ``reason`` column."""
    without_loan = fines.join(loans, "loan_id", "left_anti").withColumn(
        "reason", lit("unknown_loan")
    )
    with_orphaned_loan = fines.join(orphaned_loans, "loan_id", "left_semi").withColumn(
        "reason", lit("loan_quarantined")
    )
    return without_loan.unionByName(with_orphaned_loan).select(*fines.columns, "reason")


def quarantine_orphans(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Move orphaned loans and fines to quarantine tables so that all foreign key constraints are satisfied.

    No rows are lost: each either stays in its table or moves to ``quarantined_<table>``.
    """
    store = Store(spark, data_dir, store_dir)
    loans, fines, members, catalogue = store.read_all(LOANS, FINES, MEMBERS, CATALOGUE)
    orphaned_loans = materialise(find_orphaned_loans(loans, members, catalogue))
    orphans_by_table = {
        LOANS: orphaned_loans,
        FINES: materialise(find_orphaned_fines(fines, loans, orphaned_loans)),
    }
    for table, orphans in orphans_by_table.items():
        store.remove(table, orphans.select(table.key))
        store.append(quarantine_table_name(table), orphans)
    store.publish()
    return union_all(
        store.read(quarantine_table_name(table)).select(
            lit(table.name).alias("table_name"),
            col(table.key).alias("row_key"),
            "reason",
        )
        for table in orphans_by_table
    )
