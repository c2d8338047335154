"""Build the reports that compare actual hours with forecasts and budgets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger import rules
from shiftledger.functions.aggregates import strict_sum, total_hours
from shiftledger.functions.text import is_one_of, recode
from shiftledger.operators.classification import to_forecast_bin
from shiftledger.operators.forecasts import attach_forecast
from shiftledger.operators.grid import (
    attach_daily_map,
    has_day_entry,
    build_monthly_grid,
    get_day_value,
    explode_days,
)
from shiftledger.operators.relational import cross_join_dimension
from shiftledger.periods import Period
from shiftledger.schemas import BIN, FORECAST_KEY, TEAM_KEY, TOTAL_HOURS_TYPE, WORK_DATE
from shiftledger.storage.scratch import materialize

REPORT_CELL_KEY = (WORK_DATE, BIN, *TEAM_KEY, "broad_cat", "year_month")
MEASURE = "actual_vs_forecast"


def build_report_grid(
    actuals: DataFrame, rates: DataFrame, bins: DataFrame, period: Period
) -> DataFrame:
    """Build a monthly report grid with actuals and daily rates attached.

    The grid is the cross product of the period's dates that have actuals, all bins, and all stations and
    departments with actuals on any date. ``actuals`` is scanned four times, so pass a materialized DataFrame.
    """
    teams = cross_join_dimension(
        actuals.select("station").distinct(), actuals.select("department")
    )
    grid = build_monthly_grid(
        teams, bins, actuals.filter(period.holds()).select(WORK_DATE)
    )
    return attach_forecast(
        attach_daily_map(
            grid, actuals, [BIN, "broad_cat", *TEAM_KEY], "actual_hours", period
        ),
        rates,
    )


def fill_daily_gaps(grid: DataFrame, always_forecast: Sequence[str] = ()) -> DataFrame:
    """Explode a report grid into daily rows, filling missing or null hours with 0.

    A cell gets its forecast rate only on days with actuals, unless its bin is in ``always_forecast``.
    """
    include_forecast = has_day_entry("actual_hours") | is_one_of(
        F.col(BIN), always_forecast
    )
    return explode_days(grid).withColumns(
        {
            "actual_hours": F.coalesce(get_day_value("actual_hours"), F.lit(0)),
            "forecast_hours": F.coalesce(
                F.when(include_forecast, F.col("forecast_hours")), F.lit(0)
            ),
        }
    )


def mask_unforecast_bins(
    report: DataFrame, bins: Sequence[str] = rules.UNFORECAST_BINS
) -> DataFrame:
    """Set the forecast to null for unplanned bins, so that their hours do not look like overruns."""
    return report.withColumn(
        "forecast_hours", F.when(~is_one_of(F.col(BIN), bins), F.col("forecast_hours"))
    )


def apply_bin_captions(
    report: DataFrame, captions: Mapping[str, str] = rules.BIN_CAPTIONS
) -> DataFrame:
    """Shorten bin names for display."""
    return report.withColumn(BIN, recode(F.col(BIN), captions))


def unpivot_measures(report: DataFrame) -> DataFrame:
    """Unpivot actual and forecast hours into one row per measure, labelled with its caption."""
    id_columns = [name for name in report.columns if name not in rules.MEASURE_CAPTIONS]
    measures = [
        F.col(name).alias(caption) for name, caption in rules.MEASURE_CAPTIONS.items()
    ]
    return report.unpivot(id_columns, measures, MEASURE, "hours")


def daily_report(
    actuals: DataFrame,
    rates: DataFrame,
    departures: DataFrame,
    bins: DataFrame,
    run_date: date,
    months: int = rules.REPORT_MONTHS,
    always_forecast: Sequence[str] = rules.ALWAYS_FORECAST_BINS,
) -> DataFrame:
    """Build gap-filled daily actual and forecast hours for the rolling months ending with the month of ``run_date``.

    ``dep_flights_per_day`` repeats on every row for a station and day, so it must not be summed.
    """
    period = Period.rolling_months(run_date, months)
    grid = build_report_grid(actuals, rates, bins, period)
    grid = attach_daily_map(
        grid, departures, ["station"], "dep_flights_per_day", period
    )
    return apply_bin_captions(
        mask_unforecast_bins(fill_daily_gaps(grid, always_forecast))
    ).select(
        *REPORT_CELL_KEY,
        "actual_hours",
        "forecast_hours",
        F.lit(run_date).alias("date_data"),
        get_day_value("dep_flights_per_day").alias("dep_flights_per_day"),
    )


def budget_report(
    actuals: DataFrame, rates: DataFrame, bins: DataFrame, run_date: date
) -> DataFrame:
    """Build gap-filled actual and budgeted hours for the year of ``run_date``, with one row per cell and measure.

    If the budget has multiple rates for a month, a cell with actuals appears once per rate.
    """
    rate = F.coalesce("forecast_hours", F.lit(0))
    rate_lists = rates.groupBy(*FORECAST_KEY).agg(F.collect_list(rate).alias("rates"))
    daily_grid = explode_days(
        build_report_grid(actuals, rate_lists, bins, Period.calendar_year(run_date))
    )
    daily_grid = daily_grid.withColumn(
        "forecast_hours",
        F.explode_outer(F.when(has_day_entry("actual_hours"), F.col("rates"))),
    )
    actual = F.coalesce(get_day_value("actual_hours"), F.lit(0))
    return unpivot_measures(
        daily_grid.select(
            *REPORT_CELL_KEY, actual.alias("actual_hours"), rate.alias("forecast_hours")
        )
    )


def month_to_date_report(
    report: DataFrame, categories: Sequence[str] = rules.BROAD_CATEGORIES
) -> DataFrame:
    """Unpivot the daily report by measure, adding the running total ``mtd`` and flagging actuals over forecast ``red``.

    Both totals are computed before the unpivot doubles the row count, over a window of at most 31 days.
    """
    month_window = Window.partitionBy(
        *TEAM_KEY, BIN, "broad_cat", "year_month"
    ).orderBy(WORK_DATE)
    running_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    is_overrun = F.col("actual_hours") > F.col("forecast_hours")
    flags = {
        "actual_hours": F.when(is_overrun, "red").when(~is_overrun, "black"),
        "forecast_hours": F.lit("black"),
    }
    running_totals = report.filter(
        F.col("broad_cat").isin(list(categories))
    ).withColumns({f"mtd_{name}": strict_sum(name, running_window) for name in flags})
    measures = [
        F.struct(
            F.lit(rules.MEASURE_CAPTIONS[name]).alias(MEASURE),
            F.col(name).alias("hours"),
            F.col(f"mtd_{name}").alias("mtd"),
            flag.alias("red_black"),
        )
        for name, flag in flags.items()
    ]
    return running_totals.select(
        *REPORT_CELL_KEY,
        "date_data",
        "dep_flights_per_day",
        F.inline(F.array(*measures)),
    )


def calendar_report(
    classified: DataFrame, rates: DataFrame, period: Period
) -> DataFrame:
    """Compare unrounded actual hours with the forecast for every calendar day, observed team and forecast bin."""
    # Lines outside the period are needed only to keep their team in the grid, so aggregate them to one null-date row per bin.
    work_date = F.when(period.holds(), F.col(WORK_DATE)).alias(WORK_DATE)
    daily = classified.groupBy(work_date, *TEAM_KEY, to_forecast_bin().alias(BIN)).agg(
        total_hours().alias("actual_hours")
    )
    daily = materialize(daily, "daily-hours")

    one_row = classified.sparkSession.range(1, numPartitions=1)
    bins = one_row.select(F.explode(F.lit(list(rules.FORECAST_BINS))).alias(BIN))
    days = one_row.select(F.explode(period.days()).alias(WORK_DATE))
    grid = build_monthly_grid(daily.select(*TEAM_KEY).distinct(), bins, days)
    grid = attach_forecast(
        attach_daily_map(grid, daily, [*TEAM_KEY, BIN], "actual_hours", period), rates
    )
    hours = F.coalesce(get_day_value("actual_hours"), F.lit(0)).cast(TOTAL_HOURS_TYPE)
    return explode_days(grid).select(
        WORK_DATE, *TEAM_KEY, BIN, hours.alias("actual_hours"), "forecast_hours"
    )
