"""Variance, trend, staffing and workforce queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftledger.analytics import sketches, staffing, trends, variance, workforce
from shiftledger.operators.budget import daily_budget
from shiftledger.operators.classification import filter_by_worked_code
from shiftledger.plans import derived, modelling
from shiftledger.queries import DEFAULT_RUN_DATE
from shiftledger.sources.inputs import Inputs
from shiftledger.storage.scratch import new_scratch_path


def monthly_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly actual and forecast hours, keeping unmatched rows from both sides."""
    inputs = Inputs(spark, data_dir)
    return variance.monthly_variance(
        derived.build_actuals_with_overtime(inputs),
        derived.build_forecast_rates(inputs),
    )


def month_end_projection(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Project the current month's total hours against its forecast, with the remaining hours per day."""
    inputs = Inputs(spark, data_dir)
    actuals = derived.build_actuals_with_overtime(
        inputs, derived.merged_timecards(inputs)
    )
    return variance.month_end_projection(
        actuals, derived.build_forecast_rates(inputs), run_date
    )


def forecast_vs_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily forecast rates with daily budget rates."""
    inputs = Inputs(spark, data_dir)
    return variance.forecast_vs_budget(
        derived.build_forecast_rates(inputs), daily_budget(inputs.budget)
    )


def forecast_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a team exhausted its forecast hours, and the date of each overrun."""
    inputs = Inputs(spark, data_dir)
    daily_hours = variance.sum_daily_hours_by_forecast_bin(
        derived.build_classified_lines(inputs)
    )
    return variance.forecast_overruns(daily_hours, derived.build_forecast_rates(inputs))


def hours_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hours and exact headcount by month, team and bin, with subtotals and a grand total."""
    return trends.hours_rollup(derived.build_classified_lines(Inputs(spark, data_dir)))


def year_over_year_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly and year-to-date hours with the prior year."""
    return trends.compute_year_over_year(
        derived.build_actuals_with_overtime(Inputs(spark, data_dir))
    )


def trailing_overtime_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overtime as a share of worked hours over a trailing four-week window."""
    return trends.trailing_overtime_share(
        derived.build_classified_lines(Inputs(spark, data_dir))
    )


def top_overtime_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten employees by overtime per station and month."""
    return trends.top_overtime_employees(
        derived.build_classified_lines(Inputs(spark, data_dir))
    )


def monthly_hours_per_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute worked hours per departure by month and team, compared with the network-wide rate."""
    inputs = Inputs(spark, data_dir)
    return staffing.monthly_hours_per_departure(
        derived.build_classified_lines(inputs), derived.build_departures(inputs)
    )


def daily_hours_per_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute worked hours per departure by day and station."""
    inputs = Inputs(spark, data_dir)
    return staffing.daily_hours_per_departure(
        derived.build_classified_lines(inputs), derived.build_station_legs(inputs)
    )


def hourly_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute worked minutes and headcount per team and clock hour."""
    return staffing.hourly_staffing(
        derived.build_classified_lines(Inputs(spark, data_dir))
    )


def staff_at_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ground staff clocked in at each scheduled departure."""
    inputs = Inputs(spark, data_dir)
    return staffing.staff_at_departure(
        derived.build_classified_lines(inputs), derived.build_station_legs(inputs)
    )


def employee_assignment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each employee's history of cost centre and job title assignments."""
    return workforce.assignment_spells(Inputs(spark, data_dir).history)


def headcount_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each team's monthly headcount change into joiners, leavers and transfers."""
    return workforce.headcount_movements(
        derived.build_classified_lines(Inputs(spark, data_dir))
    )


def sick_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return continuous periods of sick leave per employee."""
    return workforce.sick_spells(
        derived.build_classified_lines(Inputs(spark, data_dir))
    )


def work_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each employee's worked lines into duty periods that may span breaks and midnight."""
    inputs = Inputs(spark, data_dir)
    return workforce.work_sessions(
        filter_by_worked_code(inputs.history, inputs.lookups)
    )


def labor_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cost centres into pools that share staff and must therefore be planned together."""
    return workforce.labor_pools(Inputs(spark, data_dir).history)


def approx_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly, yearly and all-time distinct employees per station from stored monthly sketches."""
    return modelling.estimate_headcount(
        Inputs(spark, data_dir), new_scratch_path(spark, "headcount")
    )


def approx_day_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of worked hours per employee-day for each team."""
    return sketches.compute_daily_hours_quantiles(
        derived.build_classified_lines(Inputs(spark, data_dir))
    )


def approx_frequent_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent project codes in each month's timecards."""
    return sketches.find_frequent_projects(Inputs(spark, data_dir).history)
