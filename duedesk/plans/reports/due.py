"""Reports, reminders and notices for loans that are due soon or overdue."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    count,
    floor,
    lit,
    sort_array,
    struct,
)

from duedesk.functions.fines import (
    days_past_due,
    accrued_fine,
    is_open,
    is_overdue,
    calculate_fine,
)
from duedesk.operators.running import running_total, with_running_values
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import CATALOGUE, LOANS, MEMBERS
from duedesk.sources.scratch import materialise
from duedesk.sources.tables import read_table, read_tables

TITLE_SEPARATOR = " | "

_KEYS_PER_BUCKET = 2**16


def filter_due_soon(
    loans: DataFrame, policy: Policy, open_only: bool = False
) -> DataFrame:
    """Return loans due strictly between ``policy.clock`` and ``policy.due_soon_days`` days later.

    Due dates are treated as midnight, so loans due today are always excluded, and loans due on the last
    day are included unless the clock is exactly midnight. Returned loans are included unless ``open_only``.
    """
    last_day = (
        policy.clock + timedelta(days=policy.due_soon_days) - timedelta.resolution
    ).date()
    due_loans = loans.filter(
        (col("due_date") > policy.today) & (col("due_date") <= last_day)
    )
    return due_loans.filter(is_open()) if open_only else due_loans


def _title_list_aggregates(*order_cols: str) -> list[Column]:
    """Return aggregates that merge single loans or partial aggregates into one ordered title list."""
    sorted_entries = sort_array(collect_list(struct(*order_cols, "titles")))
    return [
        F.sum("loans_due").alias("loans_due"),
        F.min("due_date").alias("first_due_date"),
        array_join(sorted_entries["titles"], TITLE_SEPARATOR).alias("titles"),
    ]


def _get_reminder_loans(
    loans: DataFrame, catalogue: DataFrame, policy: Policy
) -> DataFrame:
    due_loans = filter_due_soon(loans, policy, open_only=True).join(
        catalogue, "item_id"
    )
    return due_loans.select(
        "member_id",
        "due_date",
        "loan_id",
        lit(1).alias("loans_due"),
        due_loans.item_title.alias("titles"),
    )


def build_reminders(
    loans: DataFrame, members: DataFrame, catalogue: DataFrame, policy: Policy
) -> DataFrame:
    """Return one row per member with open loans due soon, listing all their titles in due date order.

    Titles are pre-aggregated in ``loan_id`` range buckets, so the final task for a bulk borrower only
    concatenates sorted partial lists. The full list must still fit in a single value;
    ``build_reminder_pages`` has no such limit.
    """
    bucket = floor(col("loan_id") / _KEYS_PER_BUCKET).alias("run")
    per_member = (
        _get_reminder_loans(loans, catalogue, policy)
        .groupBy("member_id", "due_date", bucket)
        .agg(*_title_list_aggregates("loan_id"))
        .groupBy("member_id")
        .agg(*_title_list_aggregates("due_date", "run"))
    )
    return members.select("member_id", "email_address").join(per_member, "member_id")


def build_reminder_pages(
    loans: DataFrame,
    members: DataFrame,
    catalogue: DataFrame,
    policy: Policy,
    titles_per_page: int,
) -> DataFrame:
    """Paginate each member's full reminder into numbered pages of up to ``titles_per_page`` titles."""
    due_loans = materialise(_get_reminder_loans(loans, catalogue, policy))
    pages = (
        with_running_values(
            due_loans,
            "member_id",
            ["due_date", "loan_id"],
            position=running_total("loans_due"),
        )
        .groupBy("member_id", ceil(col("position") / titles_per_page).alias("page"))
        .agg(*_title_list_aggregates("position"))
    )
    return members.select("member_id", "email_address").join(pages, "member_id")


def build_overdue_notices(
    loans: DataFrame, members: DataFrame, catalogue: DataFrame, policy: Policy
) -> DataFrame:
    """Return the overdue loan count, accrued fine and longest-overdue loan for each member with overdue loans."""
    overdue = loans.filter(is_overdue(policy.today)).withColumn(
        "days", days_past_due(policy.today)
    )
    per_member = overdue.groupBy("member_id").agg(
        count("*").alias("overdue_loans"),
        calculate_fine(F.sum("days").cast("decimal(18,0)"), policy.daily_rate).alias(
            "accrued_fine"
        ),
        F.max("days").alias("oldest_days"),
        F.min(struct("due_date", "loan_id", "item_id")).alias("oldest"),
    )
    return (
        per_member.withColumn("item_id", col("oldest.item_id"))
        .join(members, "member_id")
        .join(catalogue, "item_id", "left")
        .select(
            "member_id",
            "email_address",
            "telephone_number",
            "overdue_loans",
            "accrued_fine",
            col("oldest.loan_id").alias("oldest_loan_id"),
            "oldest_days",
            col("item_title").alias("oldest_title"),
        )
    )


def loans_due_soon(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    open_only: bool = False,
) -> DataFrame:
    """List the loans due within ``policy.due_soon_days`` days, flagging those that are still open."""
    return filter_due_soon(
        read_table(spark, data_dir, LOANS), policy, open_only
    ).withColumn("still_out", is_open())


def overdue_days(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the signed number of days from due date to today for every loan, including returned loans."""
    days = days_past_due(policy.today)
    return read_table(spark, data_dir, LOANS).select(
        "loan_id", "due_date", days.alias("overdue_days")
    )


def fine_owed(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Calculate the fine accrued at the daily rate since each loan's due date, including returned loans."""
    fine = accrued_fine(policy.today, policy.daily_rate)
    return read_table(spark, data_dir, LOANS).select(
        "loan_id", "due_date", fine.alias("fine_owed")
    )


def due_soon_reminders(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one reminder per member, listing their open loans that are due soon."""
    return build_reminders(
        *read_tables(spark, data_dir, LOANS, MEMBERS, CATALOGUE), policy
    )


def due_soon_reminder_pages(
    spark: SparkSession,
    data_dir: str,
    policy: Policy = DEFAULT_POLICY,
    titles_per_page: int = 20,
) -> DataFrame:
    """Paginate each member's reminder to keep messages readable for bulk borrowers."""
    return build_reminder_pages(
        *read_tables(spark, data_dir, LOANS, MEMBERS, CATALOGUE),
        policy,
        titles_per_page,
    )


def overdue_notices(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return one notice per member with overdue loans: contact details, accrued fine and longest-overdue item."""
    return build_overdue_notices(
        *read_tables(spark, data_dir, LOANS, MEMBERS, CATALOGUE), policy
    )
