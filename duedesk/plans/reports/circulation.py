"""Circulation statistics: loan volume, borrower activity and loan length."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    make_date,
    month,
    reduce,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from duedesk.functions.fines import days_late, is_open, calculate_fine
from duedesk.functions.text import author_names, folded
from duedesk.operators.joins import union_all
from duedesk.operators.ranking import top_per_group
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import CATALOGUE, INT, LOANS, MEMBERS
from duedesk.sources.scratch import materialise
from duedesk.sources.tables import read_table, read_tables

# 2^14 registers give a standard error of 0.8% in 16 KB per HyperLogLog sketch.
_SKETCH_PRECISION = 14

LENGTH_PERCENTILES = (50, 90, 99)


def _loan_year() -> Column:
    return year("loan_date").alias("loan_year")


def _month_number(date_col: str) -> Column:
    return year(date_col) * 12 + month(date_col)


def normalise_item_types(catalogue: DataFrame) -> DataFrame:
    """Return (item_id, item_type), with the type normalised for case and trailing spaces."""
    return catalogue.select("item_id", folded("item_type").alias("item_type"))


def compute_circulation_totals(
    loans: DataFrame, catalogue: DataFrame, members: DataFrame, policy: Policy
) -> DataFrame:
    """Roll up totals by year, type and city (depth 3), by year and type (2), by year (1) and overall (0)."""
    late_days = days_late(policy.today)
    # Pre-aggregate by member, year and type, because the rollup expands each input row into four.
    per_member = (
        loans.join(normalise_item_types(catalogue), "item_id", "left")
        .groupBy("member_id", _loan_year(), "item_type")
        .agg(
            count("*").alias("loans"),
            count(late_days).alias("late_loans"),
            F.sum(late_days).alias("days_late"),
        )
    )
    total_days_late = coalesce(F.sum("days_late"), lit(0)).cast("decimal(18,0)")
    totals = (
        per_member.join(
            members.select("member_id", folded("city").alias("city")),
            "member_id",
            "left",
        )
        .rollup("loan_year", "item_type", "city")
        .agg(
            (3 - bit_count(grouping_id())).cast(INT).alias("depth"),
            F.sum("loans").alias("loan_count"),
            count_distinct("member_id").alias("borrowers"),
            F.sum("late_loans").alias("late_loans"),
            calculate_fine(total_days_late, policy.daily_rate).alias("assessed_fines"),
        )
    )
    return totals.select("depth", *(name for name in totals.columns if name != "depth"))


def _compute_daily_deltas(loans: DataFrame) -> DataFrame:
    """Return daily counts of new and returned loans, and the net change in open and overdue loans."""

    def build_delta(event_date: Column, **changes: Column) -> Column:
        names = ("lent", "returned", "out_change", "overdue_change")
        return struct(
            event_date.alias("on_date"),
            *(changes.get(name, lit(None)).alias(name) for name in names),
        )

    loan_date = col("loan_date")
    return_date = col("return_date")
    one = lit(1)
    overdue_from = greatest(loan_date, date_add("due_date", 1))
    open_delta = when(is_open() | (return_date > loan_date), one)
    overdue_delta = when(is_open() | (return_date > overdue_from), one)
    deltas = array(
        build_delta(loan_date, lent=one, out_change=open_delta),
        build_delta(overdue_from, overdue_change=overdue_delta),
        build_delta(
            return_date,
            returned=one,
            out_change=-open_delta,
            overdue_change=-overdue_delta,
        ),
    )
    return _sum_by_day(loans.select(inline(deltas)))


def _sum_by_day(deltas: DataFrame) -> DataFrame:
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in deltas.columns
        if name != "on_date"
    )
    return deltas.groupBy("on_date").agg(*sums)


def count_open_loans_by_day(loans: DataFrame, today: date) -> DataFrame:
    """Return one row of loan counts per day, from the first loan through today.

    Each loan becomes a few deltas rather than one row for every day it is open. Running totals are
    partitioned by year and start from an opening balance carried forward to 1 January.
    """
    deltas = materialise(_compute_daily_deltas(loans).filter(col("on_date") <= today))
    first_day = deltas.filter(col("lent") > 0).agg(F.min("on_date").alias("first_day"))
    date_spine = first_day.select(
        explode(sequence("first_day", lit(today))).alias("on_date")
    )
    opening_balances = (
        deltas.filter(year("on_date") < today.year)
        .withColumn("year", explode(sequence(year("on_date") + 1, lit(today.year))))
        .select(
            make_date("year", lit(1), lit(1)).alias("on_date"),
            "out_change",
            "overdue_change",
        )
    )
    per_day = _sum_by_day(
        union_all([deltas, opening_balances, date_spine.withColumn("listed", lit(1))])
    )
    ytd_window = Window.partitionBy(year("on_date")).orderBy("on_date")
    return per_day.filter(col("listed") > 0).select(
        "on_date",
        "lent",
        "returned",
        F.sum("out_change").over(ytd_window).alias("loans_out"),
        F.sum("overdue_change").over(ytd_window).alias("loans_overdue"),
    )


def rank_items_by_loans(
    loans: DataFrame, catalogue: DataFrame, shown: int
) -> DataFrame:
    """Return the most borrowed items per year and type, breaking ties by most borrowers, then lowest ``item_id``."""
    per_item = loans.groupBy("item_id", _loan_year()).agg(
        count("*").alias("loan_count"), count_distinct("member_id").alias("borrowers")
    )
    enriched = per_item.join(
        catalogue.withColumn("item_type", folded("item_type")), "item_id"
    )
    order_cols = [desc("loan_count"), desc("borrowers"), "item_id"]
    return top_per_group(
        enriched, ["loan_year", "item_type"], order_cols, shown
    ).select(
        "loan_year",
        "item_type",
        "place",
        "item_id",
        "item_title",
        "loan_count",
        "borrowers",
    )


def rank_authors_by_loans(
    loans: DataFrame, catalogue: DataFrame, shown: int
) -> DataFrame:
    """Return the most borrowed authors per year. A loan counts in full for each of the item's authors."""
    item_authors = catalogue.select(
        "item_id", explode(author_names("author")).alias("author_name")
    )
    per_author = (
        loans.groupBy("item_id", _loan_year())
        .count()
        .join(item_authors, "item_id")
        .groupBy("loan_year", "author_name")
        .agg(F.sum("count").alias("loan_count"), count("*").alias("item_count"))
    )
    ranked = top_per_group(
        per_author, ["loan_year"], [desc("loan_count"), "author_name"], shown
    )
    return ranked.select(
        "loan_year", "place", "author_name", "loan_count", "item_count"
    )


def estimate_active_borrowers(loans: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Estimate distinct borrowers per month and type. Rolling 12-month counts merge sketches to avoid a second scan."""
    monthly = (
        loans.join(normalise_item_types(catalogue), "item_id")
        .groupBy(trunc("loan_date", "month").alias("loan_month"), "item_type")
        .agg(
            count("*").alias("loan_count"),
            hll_sketch_agg("member_id", _SKETCH_PRECISION).alias("sketch"),
        )
    )
    window_12m = (
        Window.partitionBy("item_type")
        .orderBy(_month_number("loan_month"))
        .rangeBetween(-11, 0)
    )
    sketch_12m = reduce(
        collect_list("sketch").over(window_12m),
        col("sketch"),
        lambda a, b: hll_union(a, b),
    )
    return monthly.select(
        "loan_month",
        "item_type",
        "loan_count",
        hll_sketch_estimate("sketch").alias("borrowers"),
        hll_sketch_estimate(sketch_12m).alias("borrowers_12m"),
    )


def compute_loan_length_quantiles(loans: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute loan length percentiles for returned loans, per year and item type.

    Lengths are whole days, so a histogram is exact as well as smaller and faster than a quantile sketch.
    """
    histogram = (
        loans.filter(col("return_date") >= col("loan_date"))
        .join(normalise_item_types(catalogue), "item_id")
        .groupBy(
            _loan_year(),
            "item_type",
            datediff("return_date", "loan_date").alias("days"),
        )
        .count()
    )
    window = Window.partitionBy("loan_year", "item_type")
    cumulative = histogram.withColumns(
        {
            "up_to": F.sum("count").over(window.orderBy("days")),
            "returned_loans": F.sum("count").over(window),
        }
    )
    cumulative_percent = col("up_to") * 100 / col("returned_loans")
    percentiles = (
        F.min(when(cumulative_percent >= percent, col("days"))).alias(
            f"p{percent}_days"
        )
        for percent in LENGTH_PERCENTILES
    )
    return cumulative.groupBy("loan_year", "item_type", "returned_loans").agg(
        *percentiles
    )


def compute_cohort_retention(members: DataFrame, loans: DataFrame) -> DataFrame:
    """Compute the fraction of each monthly sign-up cohort that borrowed in each month since sign-up."""
    member_cohorts = members.select(
        "member_id", trunc("membership_start_date", "month").alias("cohort_month")
    )
    cohort_sizes = member_cohorts.groupBy("cohort_month").agg(
        count("*").alias("cohort_size")
    )
    months_since = _month_number("loan_date") - _month_number("cohort_month")
    active_counts = (
        loans.select("member_id", trunc("loan_date", "month").alias("loan_date"))
        .distinct()
        .join(member_cohorts, "member_id")
        .filter(months_since >= 0)
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_members"))
    )
    retention = (col("active_members") / col("cohort_size")).alias("retention")
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_size", "active_members", retention
    )


def circulation_rollup(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return circulation statistics by year, item type and city, with subtotals."""
    return compute_circulation_totals(
        *read_tables(spark, data_dir, LOANS, CATALOGUE, MEMBERS), policy
    )


def daily_loans_out(
    spark: SparkSession, data_dir: str, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return daily counts of new, returned, open and overdue loans."""
    return count_open_loans_by_day(read_table(spark, data_dir, LOANS), policy.today)


def top_items(spark: SparkSession, data_dir: str, shown: int = 10) -> DataFrame:
    """Return the most borrowed items of each type in each year."""
    return rank_items_by_loans(*read_tables(spark, data_dir, LOANS, CATALOGUE), shown)


def top_authors(spark: SparkSession, data_dir: str, shown: int = 20) -> DataFrame:
    """Return the most borrowed authors of each year, crediting every co-author."""
    return rank_authors_by_loans(*read_tables(spark, data_dir, LOANS, CATALOGUE), shown)


def approx_active_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct borrowers of each item type per month and over a rolling 12-month window."""
    return estimate_active_borrowers(*read_tables(spark, data_dir, LOANS, CATALOGUE))


def approx_loan_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan length percentiles by item type and year, for use in setting loan periods."""
    return compute_loan_length_quantiles(
        *read_tables(spark, data_dir, LOANS, CATALOGUE)
    )


def member_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly borrower retention for each sign-up cohort."""
    return compute_cohort_retention(*read_tables(spark, data_dir, MEMBERS, LOANS))
