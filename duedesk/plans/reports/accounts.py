"""Reports on member balances, aged debt and fine repayments."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    trunc,
    when,
)

from duedesk.functions.columns import zero_if_null
from duedesk.functions.fines import (
    balance,
    days_past_due,
    is_open,
    is_overdue,
    money_sum,
)
from duedesk.functions.text import folded
from duedesk.operators.running import running_total, with_running_values
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import DATE, FINES, LOANS, MEMBERS, MONEY
from duedesk.sources.scratch import materialise
from duedesk.sources.tables import read_table, read_tables

# Aged debt bands as (label, maximum age in days). Anything older falls into OLDEST_BAND.
AGE_BANDS = (("0-30", 30), ("31-90", 90), ("91-365", 365))
OLDEST_BAND = "366+"


def build_account_summaries(
    members: DataFrame, loans: DataFrame, fines: DataFrame, today: date
) -> DataFrame:
    """Return one row of loan and fine totals per member, including members with no loans."""
    loan_stats = loans.groupBy("member_id").agg(
        count("*").alias("loan_count"),
        count_distinct("item_id").alias("distinct_items"),
        count_if(is_open()).alias("open_loans"),
        count_if(is_overdue(today)).alias("overdue_loans"),
        count_if(col("return_date") > col("due_date")).alias("late_returns"),
        F.max("loan_date").alias("last_loan_date"),
    )
    fine_totals = (
        fines.join(loans, "loan_id")
        .groupBy("member_id")
        .agg(
            money_sum("fine_owed").alias("fines_owed"),
            money_sum("amount_repaid").alias("fines_repaid"),
        )
    )
    count_cols = (
        "loan_count",
        "distinct_items",
        "open_loans",
        "overdue_loans",
        "late_returns",
    )
    return (
        members.select("member_id")
        .join(loan_stats, "member_id", "left")
        .join(fine_totals, "member_id", "left")
        .withColumns(zero_if_null(*count_cols, "fines_owed", "fines_repaid"))
        .withColumn("balance", (col("fines_owed") - col("fines_repaid")).cast(MONEY))
    )


def compute_aged_debt(
    fines: DataFrame, loans: DataFrame, members: DataFrame, today: date
) -> DataFrame:
    """Aggregate unpaid fines by city and age band. Overpayments do not offset other fines."""
    age = days_past_due(today)
    band = coalesce(
        *(when(age <= max_age, label) for label, max_age in AGE_BANDS), lit(OLDEST_BAND)
    )
    per_debtor = (
        fines.filter(balance() > 0)
        .join(loans, "loan_id")
        .groupBy("member_id", band.alias("age_band"))
        .agg(count("*").alias("fine_count"), F.sum(balance()).alias("outstanding"))
    )
    return (
        per_debtor.join(
            members.select("member_id", folded("city").alias("city")),
            "member_id",
            "left",
        )
        .groupBy("city", "age_band")
        .agg(
            F.sum("fine_count").alias("fine_count"),
            count("*").alias("debtors"),
            money_sum("outstanding").alias("outstanding"),
        )
    )


def build_fine_statements(fines: DataFrame, loans: DataFrame) -> DataFrame:
    """Return ledger entries for each fine's charge and any repayment, with the member's running balance."""

    def build_entry(kind: str, entry_date: Column, amount: Column) -> Column:
        return struct(
            lit(kind).alias("entry_kind"),
            entry_date.alias("entry_date"),
            amount.alias("amount"),
        )

    charge = build_entry("charge", col("due_date"), col("fine_owed"))
    repayment_date = coalesce(col("date_of_repayment").cast(DATE), "due_date")
    repayment = build_entry("repayment", repayment_date, -col("amount_repaid"))
    entries = fines.join(loans, "loan_id").select(
        "fine_id", "member_id", inline(array(charge, repayment))
    )
    # Within a day, 'charge' sorts before 'repayment'.
    statements = with_running_values(
        materialise(entries.filter(isnotnull("amount"))),
        "member_id",
        ["entry_date", "entry_kind", "fine_id"],
        running_balance=running_total("amount"),
    )
    return statements.select(
        "fine_id",
        "entry_kind",
        "member_id",
        "entry_date",
        "amount",
        col("running_balance").cast(MONEY),
    )


def sum_daily_repayments(fines: DataFrame) -> DataFrame:
    """Sum repayments by day and payment method. A null day or method forms its own group."""
    per_day = (
        fines.filter(isnotnull("amount_repaid"))
        .withColumn("repayment_day", col("date_of_repayment").cast(DATE))
        .groupBy("repayment_day", folded("repayment_method").alias("method"))
        .agg(count("*").alias("payments"), money_sum("amount_repaid").alias("takings"))
    )
    mtd_window = Window.partitionBy("method", trunc("repayment_day", "month")).orderBy(
        "repayment_day"
    )
    month_to_date = F.sum("takings").over(mtd_window).cast(MONEY)
    return per_day.withColumn(
        "month_to_date", when(isnotnull("repayment_day"), month_to_date)
    )


def member_account_summary(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Summarise each member's loans, late returns and outstanding balance."""
    return build_account_summaries(
        *read_tables(spark, data_dir, MEMBERS, LOANS, FINES), policy.today
    )


def fine_ageing(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return the aged debt report: unpaid fines by city and days past due."""
    return compute_aged_debt(
        *read_tables(spark, data_dir, FINES, LOANS, MEMBERS), policy.today
    )


def member_fine_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's statement of fines and repayments, with a running balance."""
    return build_fine_statements(*read_tables(spark, data_dir, FINES, LOANS))


def repayment_takings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily fine repayments by payment method, with month-to-date totals."""
    return sum_daily_repayments(read_table(spark, data_dir, FINES))
