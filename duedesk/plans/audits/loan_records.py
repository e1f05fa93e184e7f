"""Data quality checks for loans that satisfy every constraint but are logically inconsistent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    inline,
    isnotnull,
    lit,
    struct,
)

from duedesk.functions.fines import is_open
from duedesk.operators.joins import join_summary, union_all
from duedesk.operators.running import running_total, with_running_values
from duedesk.schemas import CATALOGUE, FINES, INT, LOANS, MEMBERS, Table
from duedesk.sources.tables import read_table, read_tables

# Maps each anomaly to a pair of date columns, in their expected chronological order.
DATE_ANOMALY_CHECKS = {
    "due_before_loan": ("loan_date", "due_date"),
    "returned_before_loan": ("loan_date", "return_date"),
    "before_membership": ("membership_start_date", "loan_date"),
    "after_membership": ("loan_date", "membership_end_date"),
    "before_added": ("added_date", "loan_date"),
    "after_withdrawal": ("loan_date", "lost_or_removed_date"),
}


def find_date_anomalies(
    loans: DataFrame, members: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return (loan_id, anomaly, days_off) for each failed date check.

    A missing date, member or item skips only the checks that depend on it.
    """
    checks = (
        struct(
            lit(anomaly).alias("anomaly"),
            datediff(earlier_col, later_col).alias("days_off"),
        )
        for anomaly, (earlier_col, later_col) in DATE_ANOMALY_CHECKS.items()
    )
    enriched_loans = loans.join(members, "member_id", "left").join(
        catalogue, "item_id", "left"
    )
    return enriched_loans.select("loan_id", inline(array(*checks))).filter(
        col("days_off") > 0
    )


def find_overlapping_loans(loans: DataFrame) -> DataFrame:
    """Return loans that started while earlier loans of the same item were open, with the number of such loans.

    Avoids a self-join by keeping a running count per item: +1 on checkout and -1 on return. Returns sort
    before checkouts within a day, so a checkout on the day of a return is not an overlap.
    """
    increment = (is_open() | (col("return_date") > col("loan_date"))).cast(INT)
    checkout = struct(
        col("loan_date").alias("day"),
        lit(True).alias("is_lending"),
        increment.alias("change"),
    )
    decrement = (-increment).alias("change")
    checkin = struct(
        col("return_date").alias("day"), lit(False).alias("is_lending"), decrement
    )
    events = loans.select(
        "loan_id", "item_id", inline(array(checkout, checkin))
    ).filter(isnotnull("day"))
    totals = with_running_values(
        events, "item_id", ["day", "is_lending", "loan_id"], out=running_total("change")
    )
    prior_open_count = col("out") - col("change")
    return totals.filter(col("is_lending") & (prior_open_count > 0)).select(
        "loan_id",
        "item_id",
        col("day").alias("loan_date"),
        prior_open_count.alias("earlier_still_out"),
    )


def later_copies(rows: DataFrame, table: Table) -> DataFrame:
    """Return (table_name, row_key, first_key, copies) for each duplicate of an earlier row, ignoring the key."""
    entries = rows.select(
        col(table.key).alias("row_key"), struct(*table.input_columns[1:]).alias("entry")
    )
    duplicate_groups = (
        entries.groupBy("entry")
        .agg(F.min("row_key").alias("first_key"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    duplicates = join_summary(entries, duplicate_groups, "entry", "inner").filter(
        col("row_key") > col("first_key")
    )
    return duplicates.select(
        lit(table.name).alias("table_name"), "row_key", "first_key", "copies"
    )


def loan_date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loans whose dates satisfy every constraint but are logically inconsistent."""
    return find_date_anomalies(*read_tables(spark, data_dir, LOANS, MEMBERS, CATALOGUE))


def overlapping_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping loans of the same item, which suggest missed check-ins or duplicate entries."""
    return find_overlapping_loans(read_table(spark, data_dir, LOANS))


def double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate loans and fines, which pass the primary key check because their surrogate keys differ."""
    tables = (LOANS, FINES)
    return union_all(map(later_copies, read_tables(spark, data_dir, *tables), tables))
