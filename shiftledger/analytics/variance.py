"""Monthly variance analysis: actuals versus planned hours, and forecast versus budget."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger import rules
from shiftledger.functions.aggregates import sum_or_zero, total_hours
from shiftledger.functions.dates import days_in_month, year_month
from shiftledger.functions.numbers import safe_divide
from shiftledger.operators.classification import to_forecast_bin
from shiftledger.operators.relational import (
    full_join_with_coverage,
    filter_not_null,
    null_safe_join,
)
from shiftledger.periods import Period
from shiftledger.schemas import BIN, HOURS, FORECAST_KEY, TEAM_KEY, WORK_DATE

_MONTHLY_KEYS = ("year_month", *TEAM_KEY, BIN)


def _compute_monthly_forecasts(rates: DataFrame) -> DataFrame:
    """Multiply the rounded daily rates used in the reports by the number of days in the month."""
    return rates.select(
        *FORECAST_KEY,
        (F.col("forecast_hours") * days_in_month("year_month")).alias("month_forecast"),
    )


def monthly_variance(actuals: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute monthly actual minus forecast hours, keeping unmatched rows from both sides."""
    forecast_bin_actuals = filter_not_null(actuals, WORK_DATE).filter(
        F.col(BIN).isin(*rules.FORECAST_BINS)
    )
    monthly_actuals = forecast_bin_actuals.groupBy(*FORECAST_KEY).agg(
        F.sum("actual_hours").alias("hours")
    )
    actual = F.coalesce("hours", F.lit(0))
    forecast = F.col("month_forecast")
    return full_join_with_coverage(
        monthly_actuals,
        _compute_monthly_forecasts(rates),
        FORECAST_KEY,
        "actual_only",
        "forecast_only",
    ).select(
        *_MONTHLY_KEYS,
        "coverage",
        actual.alias("actual_hours"),
        forecast.alias("forecast_hours"),
        (actual - forecast).alias("variance_hours"),
        safe_divide(actual - forecast, forecast).alias("variance_ratio"),
    )


def month_end_projection(
    actuals: DataFrame, rates: DataFrame, run_date: date
) -> DataFrame:
    """Project month-end hours as month-to-date actuals plus the forecast for the days from ``run_date`` onward."""
    month = Period.rolling_months(run_date, 1)
    mtd_period = Period(month.first, run_date - timedelta(days=1))
    remaining_days = month.day_count - mtd_period.day_count
    series_key = [*TEAM_KEY, BIN]

    mtd_actuals = (
        actuals.filter(mtd_period.holds())
        .groupBy(*series_key)
        .agg(sum_or_zero("actual_hours").alias("hours"))
    )
    month_rates = filter_not_null(rates, "department", "forecast_hours").filter(
        F.col("year_month") == f"{run_date:%Y-%m}"
    )
    mtd_hours = F.coalesce("hours", F.lit(0))
    daily_rate = F.col("forecast_hours")
    forecast = daily_rate * month.day_count
    projected = mtd_hours + daily_rate * remaining_days
    return null_safe_join(month_rates, mtd_actuals, series_key, "left").select(
        *series_key,
        mtd_hours.alias("mtd_hours"),
        forecast.alias("month_forecast"),
        projected.alias("projected_hours"),
        ((forecast - mtd_hours) / remaining_days).alias("hours_left_per_day"),
        (projected > forecast).alias("over_forecast"),
    )


def forecast_vs_budget(forecast_rates: DataFrame, budget_rates: DataFrame) -> DataFrame:
    """Compare daily forecast and budget rates. Overtime is excluded because the budget does not include it."""
    budget = budget_rates.withColumnRenamed("forecast_hours", "budget_hours")
    forecast = filter_not_null(forecast_rates, "department").filter(
        F.col(BIN) != rules.TOTAL_OVERTIME
    )
    return full_join_with_coverage(
        budget, forecast, FORECAST_KEY, "budget_only", "forecast_only"
    ).selectExpr(
        *_MONTHLY_KEYS,
        "budget_hours",
        "forecast_hours",
        "coverage",
        "forecast_hours - budget_hours AS difference",
    )


def sum_daily_hours_by_forecast_bin(classified: DataFrame) -> DataFrame:
    """Sum non-null hours per day, team and forecast bin without truncation. Supports batch and streaming input."""
    lines = filter_not_null(classified, WORK_DATE, HOURS).withColumn(
        BIN, to_forecast_bin()
    )
    forecast_bin_lines = lines.filter(F.col(BIN).isin(*rules.FORECAST_BINS))
    return forecast_bin_lines.groupBy(WORK_DATE, *TEAM_KEY, BIN).agg(
        total_hours().alias("hours")
    )


def forecast_overruns(daily_hours: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the months whose hours exceed the forecast, with the first date the running total exceeded it.

    ``daily_hours`` is the output of :func:`sum_daily_hours_by_forecast_bin`.
    """
    with_month = daily_hours.withColumn("year_month", year_month(WORK_DATE))
    with_forecast = null_safe_join(
        with_month, _compute_monthly_forecasts(rates), FORECAST_KEY
    )
    running_totals = with_forecast.withColumn(
        "so_far",
        F.sum("hours").over(Window.partitionBy(*FORECAST_KEY).orderBy(WORK_DATE)),
    )
    monthly_totals = running_totals.groupBy(*_MONTHLY_KEYS, "month_forecast").agg(
        total_hours("hours").alias("month_hours"),
        F.min(F.when(F.expr("so_far > month_forecast"), F.col(WORK_DATE))).alias(
            "first_over_date"
        ),
    )
    return monthly_totals.filter("month_hours > month_forecast")
