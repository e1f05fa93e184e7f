"""Churn model: predict which active members will stop borrowing, from visit frequency and recency."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    log1p,
    year,
)

from duedesk.plans.models.classifier import Quantisation, publish_predictions
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import LOANS, MEMBERS
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store

_DAYS_PER_YEAR = 365


def compute_yearly_activity(loans: DataFrame, today: date) -> DataFrame:
    """Aggregate loans per member and active year. Years end on today's date, and ``age`` 0 is the most recent."""
    calendar_years = today.year - year("loan_date")
    age = calendar_years - (
        col("loan_date") >= _years_back(today, calendar_years)
    ).cast("int")
    visits = (
        loans.filter(col("loan_date") < today).groupBy("member_id", "loan_date").count()
    )
    return visits.groupBy("member_id", age.alias("age")).agg(
        F.sum("count").alias("recent_loans"),
        count("*").alias("recent_visits"),
        F.max("loan_date").alias("last_visit"),
    )


def build_lapse_cases(loans: DataFrame, members: DataFrame, today: date) -> DataFrame:
    """Build a year-end snapshot per member and active year, labelled by whether they lapsed the following year.

    Cases whose outcome falls in the most recent year are held out, and earlier years are used for training.
    The oldest year has only partial data, so it is used only for lag features if another training year exists.
    """
    activity = materialise(compute_yearly_activity(loans, today))
    age = col("age")
    (max_age,) = activity.agg(F.max(age)).first()
    # Window partitions stay small: a member has one row per year, regardless of loan volume.
    member_window = Window.partitionBy("member_id").orderBy(age)
    year_end = _years_back(today, age)
    cases = activity.join(
        members.select("member_id", "membership_start_date"), "member_id"
    ).withColumns(
        {
            "label": count("*").over(member_window.rangeBetween(-1, -1)) == 0,
            "older_visits": coalesce(
                F.sum("recent_visits").over(member_window.rangeBetween(1, 1)), lit(0)
            ),
            "days_absent": datediff(year_end, "last_visit"),
            "days_a_member": datediff(year_end, "membership_start_date"),
            "is_training": age > 1,
        }
    )
    return cases.filter(age.between(1, max((max_age or 0) - 1, 2)))


def _years_back(today: date, years: Column) -> Column:
    return add_months(lit(today), -12 * years)


def lapse_features() -> dict[str, Column]:
    """Return features for loan volume, visit frequency, recency and membership tenure."""
    return {
        "recent_loans": log1p("recent_loans"),
        "recent_visits": log1p("recent_visits"),
        "older_visits": log1p("older_visits"),
        "quarters_absent": 4 * col("days_absent") / _DAYS_PER_YEAR,
        "tenure": log1p(greatest("days_a_member", lit(0)) / _DAYS_PER_YEAR),
    }


def member_lapse_model(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    policy: Policy = DEFAULT_POLICY,
    resolution: Quantisation = Quantisation(),
) -> DataFrame:
    """Predict which active members will lapse, as of a year before ``policy.today``, and compare with actuals."""
    store = Store(spark, data_dir, store_dir)
    cases = build_lapse_cases(*store.read_all(LOANS, MEMBERS), policy.today)
    output_cols = ("member_id", "lapsed", "lapse_probability")
    return publish_predictions(
        store, "member_lapses", cases, lapse_features(), output_cols, resolution
    )
