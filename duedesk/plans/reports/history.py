"""Loan history reports: library-wide (one row per fine) and per member (one row per loan)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff, lit, struct

from duedesk.functions.columns import zero_if_null
from duedesk.functions.fines import balance, money_sum
from duedesk.operators.running import previous_value, running_total, with_running_values
from duedesk.schemas import CATALOGUE, FINES, LOANS, MEMBERS
from duedesk.sources.tables import read_tables

HISTORY_VIEW = "loan_history"
HISTORY_COLUMNS = (
    "loan_id",
    "item_id",
    "item_type",
    "item_title",
    "loan_date",
    "due_date",
    "fine_owed",
    "amount_repaid",
    "date_of_repayment",
    "repayment_method",
    "outstanding_balance",
)


def join_fined_loans(
    loans: DataFrame, catalogue: DataFrame, fines: DataFrame
) -> DataFrame:
    """Inner join fines to loans and the catalogue, returning one row per matched fine with all columns."""
    # Most loans have no fine, so joining fines first reduces the input to the catalogue join.
    return (
        fines.withColumn("outstanding_balance", balance())
        .join(loans, "loan_id")
        .join(catalogue, "item_id")
    )


def build_history_report(
    loans: DataFrame, catalogue: DataFrame, fines: DataFrame
) -> DataFrame:
    """Return the loan history ordered by ``loan_id``, with one row per fine. Loans without fines are excluded."""
    # Including fine_id in the sort key lets a loan with very many fines span multiple partitions.
    return (
        join_fined_loans(loans, catalogue, fines)
        .orderBy("loan_id", "fine_id")
        .select(*HISTORY_COLUMNS)
    )


def build_borrowing_histories(
    loans: DataFrame, members: DataFrame, catalogue: DataFrame, fines: DataFrame
) -> DataFrame:
    """Return one row per loan, with its sequence number in the member's history and its fine totals."""
    # Packing the totals into one struct minimises row size for the many loans that have no fine.
    totals = struct(
        money_sum("fine_owed").alias("fines_owed"),
        money_sum(balance()).alias("fines_outstanding"),
    )
    fine_totals = fines.groupBy("loan_id").agg(totals.alias("totals"))
    # Join the narrow totals first and the long titles last to minimise shuffle size.
    numbered_loans = with_running_values(
        loans.join(fine_totals, "loan_id", "left"),
        "member_id",
        ["loan_date", "loan_id"],
        details=members.select("member_id", "last_name"),
        loan_number=running_total(lit(1)),
        lent_before=previous_value("loan_date"),
    )
    return (
        numbered_loans.withColumn(
            "days_since_previous", datediff("loan_date", "lent_before")
        )
        .join(catalogue, "item_id", "left")
        .select("*", "totals.*")
        .withColumns(zero_if_null("fines_owed", "fines_outstanding"))
        .select(
            "loan_id",
            "member_id",
            "last_name",
            "item_title",
            "loan_date",
            "return_date",
            "loan_number",
            "days_since_previous",
            "fines_owed",
            "fines_outstanding",
        )
    )


def loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loans with their item details and fines, and register the result as the ``loan_history`` temp view."""
    report = build_history_report(
        *read_tables(spark, data_dir, LOANS, CATALOGUE, FINES)
    )
    report.createOrReplaceTempView(HISTORY_VIEW)
    return report


def member_loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's full borrowing history, numbered chronologically and including loans without fines."""
    return build_borrowing_histories(
        *read_tables(spark, data_dir, LOANS, MEMBERS, CATALOGUE, FINES)
    )
