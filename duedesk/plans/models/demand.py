"""Forecast daily loans per item type as recent level x weekday factor x seasonal factor.

The weekday and seasonal factors are pooled over all types, which stabilises low-volume types.
The seasonal factor is the ratio, in prior years, of demand around the forecast day to demand in the
level window, so it also captures growth. It is 1 when there is no prior year.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from duedesk.functions.columns import zero_if_null
from duedesk.plans.reports.circulation import normalise_item_types
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import CATALOGUE, LOANS
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store

FORECAST = "loan_demand"
FORECAST_METRICS = "loan_demand_quality"

# All windows are whole weeks, so that weekdays align.
HORIZON_DAYS = 28
_LEVEL_DAYS = 91
_SEASON_DAYS = 28
_YEAR_DAYS = 364
_WEEKDAY_DAYS = 2 * _YEAR_DAYS

# Smoothing pseudo-count, in loans, that shrinks each factor towards 1 (no effect).
_PRIOR_LOANS = 20


def compute_daily_demand(loans: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return (item_type, on_date, actual_loans) for the days that have loans."""
    joined = loans.join(normalise_item_types(catalogue), "item_id")
    return joined.groupBy("item_type", col("loan_date").alias("on_date")).agg(
        count("*").alias("actual_loans")
    )


def _sum_loans_where(condition: Column) -> Column:
    return F.sum(when(condition, col("actual_loans")).otherwise(0))


def _days_ahead() -> Column:
    return explode(sequence(lit(0), lit(HORIZON_DAYS - 1)))


def _compute_seasonal_factors(history: DataFrame, history_days: int) -> DataFrame:
    """Return (ahead, factor): each forecast day's expected demand relative to the recent daily average."""
    age, ahead = col("age"), col("ahead")
    yearly_lag = F.round(age / _YEAR_DAYS) * _YEAR_DAYS
    offset = when(
        (yearly_lag > 0) & (yearly_lag + _LEVEL_DAYS <= history_days), yearly_lag - age
    )
    past_level = _sum_loans_where(offset.between(-_LEVEL_DAYS, -1)) / _LEVEL_DAYS
    past_season = (
        _sum_loans_where(
            (offset - ahead).between(-_SEASON_DAYS // 2, _SEASON_DAYS // 2 - 1)
        )
        / _SEASON_DAYS
    )
    season = (past_season + _PRIOR_LOANS / _SEASON_DAYS) / (
        past_level + _PRIOR_LOANS / _SEASON_DAYS
    )

    in_full_weeks = age <= min(_WEEKDAY_DAYS, history_days - history_days % 7)
    weekday_loans = _sum_loans_where(in_full_weeks & ((age + ahead) % 7 == 0))
    weekday = (7 * weekday_loans + _PRIOR_LOANS) / (
        _sum_loans_where(in_full_weeks) + _PRIOR_LOANS
    )

    daily_totals = history.groupBy("age").agg(
        F.sum("actual_loans").alias("actual_loans")
    )
    return (
        daily_totals.withColumn("ahead", _days_ahead())
        .groupBy("ahead")
        .agg((season * weekday).alias("factor"))
    )


def forecast_demand(demand: DataFrame, start: date) -> DataFrame:
    """Forecast demand from ``start`` using only earlier days, alongside the actuals and a flat baseline."""
    history = demand.withColumn("age", datediff(lit(start), "on_date")).filter(
        col("age") > 0
    )
    history_days = history.agg(F.max("age")).first()[0] or 1
    levels = history.groupBy("item_type").agg(
        (
            _sum_loans_where(col("age") <= _LEVEL_DAYS) / min(_LEVEL_DAYS, history_days)
        ).alias("level"),
        (_sum_loans_where(col("age") <= HORIZON_DAYS) / HORIZON_DAYS).alias(
            "flat_loans"
        ),
    )
    return (
        levels.withColumn("ahead", _days_ahead())
        .join(_compute_seasonal_factors(history, history_days), "ahead")
        .withColumn("on_date", date_add(lit(start), "ahead"))
        .join(demand, ["item_type", "on_date"], "left")
        .withColumns(
            {
                **zero_if_null("actual_loans"),
                "forecast_loans": col("level") * col("factor"),
            }
        )
        .select("item_type", "on_date", "actual_loans", "forecast_loans", "flat_loans")
    )


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Return one row with the sum of squared errors of the forecast and of the flat baseline, and their ratio."""
    sse, flat_sse = (
        F.sum(F.pow(col(name) - col("actual_loans"), 2))
        for name in ("forecast_loans", "flat_loans")
    )
    return forecast.agg(
        sse.alias("squared_error"),
        flat_sse.alias("baseline_squared_error"),
        try_divide(sse, flat_sse).alias("error_ratio"),
    )


def loan_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    start: date | None = None,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Forecast daily loans per item type for the four weeks from ``start``, to plan desk staffing.

    Defaults to the four weeks before ``policy.today``, so that the forecast can be backtested.
    Publishes the forecast as ``loan_demand`` and its error against the flat baseline as ``loan_demand_quality``.
    """
    store = Store(spark, data_dir, store_dir)
    demand = materialise(compute_daily_demand(*store.read_all(LOANS, CATALOGUE)))
    store.replace(
        FORECAST,
        forecast_demand(demand, start or policy.today - timedelta(days=HORIZON_DAYS)),
    )
    store.publish()
    store.replace(FORECAST_METRICS, evaluate_forecast(store.read(FORECAST)))
    store.publish()
    return store.read(FORECAST).drop("flat_loans")
