"""Queries for the reports and their upstream actuals, forecast, budget and flight tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators import actuals, budget, flights, forecasts, reports
from shiftledger.periods import Period
from shiftledger.plans import derived, publishing
from shiftledger.queries import DEFAULT_RUN_DATE
from shiftledger.schemas import (
    BIN,
    TIME_CODE_KEY,
    EMPLOYEE_DAY_KEY,
    HOURS,
    LINE_END,
    LINE_START,
)
from shiftledger.sources.inputs import Inputs
from shiftledger.storage.scratch import new_scratch_path


def daily_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return gap-filled daily actual and forecast hours for twelve rolling months, with departures."""
    return publishing.publish_daily_report(
        Inputs(spark, data_dir), new_scratch_path(spark, "daily-report"), run_date
    )


def budget_report_long(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return gap-filled daily hours for the run year in long format, with separate actual and budget rows."""
    return publishing.publish_budget_report(
        Inputs(spark, data_dir), new_scratch_path(spark, "budget-report"), run_date
    )


def month_to_date_report(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the daily report with month-to-date totals, flagging days over forecast."""
    return publishing.publish_month_to_date(
        Inputs(spark, data_dir), new_scratch_path(spark, "month-to-date"), run_date
    )


def workgroup_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whole hours per day, bin, station and workgroup, including all job titles."""
    return publishing.publish_workgroup_hours(
        Inputs(spark, data_dir), new_scratch_path(spark, "workgroup-hours")
    )


def calendar_report(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 12, 31)
) -> DataFrame:
    """Compare untruncated hours with the forecast for every calendar day in twelve months of history."""
    inputs = Inputs(spark, data_dir)
    period = Period.rolling_months(run_date, inputs.rules.report_months)
    return reports.calendar_report(
        derived.build_classified_lines(inputs),
        derived.build_forecast_rates(inputs),
        period,
    )


def classify_timecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reportable history line with its bin, broad category, station, workgroup and department."""
    line_columns = [
        *EMPLOYEE_DAY_KEY,
        LINE_START,
        LINE_END,
        HOURS,
        *TIME_CODE_KEY,
        "dept",
        "job_desc",
    ]
    classified_lines = derived.build_classified_lines(Inputs(spark, data_dir))
    return classified_lines.select(
        *line_columns, BIN, "broad_cat", "station", "workgroup", "department"
    )


def daily_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the history to whole hours per day, bin, station and department."""
    return derived.daily_actuals(Inputs(spark, data_dir))


def total_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily actuals with a subtotal of the overtime bins."""
    return derived.build_actuals_with_overtime(Inputs(spark, data_dir))


def actuals_in_forecast_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot monthly actuals into twelve month columns as the baseline for next year's forecast."""
    return actuals.pivot_to_forecast_layout(total_overtime(spark, data_dir))


def hours_forecast_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the hours forecasts to one row per month, mapping planner labels to timecard labels."""
    return derived.build_hours_forecast_cells(Inputs(spark, data_dir))


def overtime_forecast_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the overtime forecasts to one row per month, mapping each job to its department."""
    return derived.build_overtime_forecast_cells(Inputs(spark, data_dir))


def daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast hours per day for each station, department, month and bin."""
    return derived.build_forecast_rates(Inputs(spark, data_dir))


def daily_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute budgeted hours per day for each station, department, month and bin."""
    return budget.daily_budget(Inputs(spark, data_dir).budget)


def attach_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join forecast rates onto all historical daily actuals, without filling gaps."""
    inputs = Inputs(spark, data_dir)
    return forecasts.attach_forecast(
        derived.build_actuals_with_overtime(inputs),
        derived.build_forecast_rates(inputs),
    )


def daily_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flight legs per day and station."""
    return derived.build_departures(Inputs(spark, data_dir))


def number_flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and number the flight legs that have a captain."""
    inputs = Inputs(spark, data_dir)
    crew_records = flights.filter_crew_records(
        inputs.flights, inputs.rules.flights_after, inputs.rules.crew_position
    )
    return flights.deduplicate_and_number_legs(crew_records)
