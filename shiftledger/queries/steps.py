"""Intermediate results of the daily report, for debugging dropped lines and tracing data lineage."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftledger.operators import classification, forecasts, reports
from shiftledger.operators.relational import union_by_name
from shiftledger.periods import Period
from shiftledger.plans import derived
from shiftledger.queries import DEFAULT_RUN_DATE
from shiftledger.schemas import BIN
from shiftledger.sources.inputs import Inputs
from shiftledger.storage.scratch import materialize


def binned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history lines whose codes map to a bin, with the bin and its broad category."""
    inputs = Inputs(spark, data_dir)
    return classification.bin_time_codes(inputs.history, inputs.lookups)


def stationed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the binned lines whose cost centre is in the station lookup, with their station and workgroup."""
    inputs = Inputs(spark, data_dir)
    return classification.attach_station(
        classification.bin_time_codes(inputs.history, inputs.lookups), inputs.lookups
    )


def lines_with_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history lines whose job title matches a rule, with their department."""
    inputs = Inputs(spark, data_dir)
    return classification.attach_department(
        inputs.history, inputs.rules.timecard_titles
    )


def planned_job_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each overtime forecast row with the department its job maps to, if any."""
    inputs = Inputs(spark, data_dir)
    jobs = union_by_name(
        sheet.select("station", "job_desc", "job_key")
        for sheet in inputs.overtime_sheets
    )
    return forecasts.attach_job_department(
        jobs, inputs.rules.forecast_titles, inputs.rules.job_key_overrides
    )


def planner_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hours forecast row with its planner labels and the department and bin they map to."""
    inputs = Inputs(spark, data_dir)
    labels = union_by_name(
        sheet.select("station", "department", "category")
        for sheet in inputs.hours_sheets
    )
    labels = labels.selectExpr(
        "*", "department AS department_label", "category AS category_label"
    )
    mapped_labels = forecasts.harmonize_labels(
        labels, inputs.rules.forecast_departments, inputs.rules.forecast_categories
    )
    return mapped_labels.select(
        "station", "department_label", "category_label", "department", BIN
    )


def planned_value_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forecast cells by raw value and parsed hours."""
    cells = derived.build_forecast_cells(Inputs(spark, data_dir))
    return (
        cells.groupBy("raw_value", "monthly_hours")
        .count()
        .withColumnRenamed("count", "cell_count")
    )


def actuals_of_report_months(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return actuals from the merged timecards for the rolling report period, before gap filling."""
    inputs = Inputs(spark, data_dir)
    period = Period.rolling_months(run_date, inputs.rules.report_months)
    return derived.build_actuals_with_overtime(
        inputs, derived.merged_timecards(inputs)
    ).filter(period.holds())


def _build_gap_filled_cells(
    inputs: Inputs, run_date: date, always_forecast: Sequence[str] = ()
) -> DataFrame:
    actuals = materialize(
        derived.build_actuals_with_overtime(inputs, derived.merged_timecards(inputs)),
        "actuals",
    )
    period = Period.rolling_months(run_date, inputs.rules.report_months)
    grid = reports.build_report_grid(
        actuals,
        derived.build_forecast_rates(inputs),
        inputs.lookups.report_bins(),
        period,
    )
    return reports.fill_daily_gaps(grid, always_forecast).select(
        *reports.REPORT_CELL_KEY, "actual_hours", "forecast_hours"
    )


def filled_cells(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return all report cells with gaps zero-filled. Only cells with actuals include their forecast."""
    return _build_gap_filled_cells(Inputs(spark, data_dir), run_date)


def cells_with_training_forecast(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the gap-filled cells, including the training forecast on days with no training hours."""
    inputs = Inputs(spark, data_dir)
    return _build_gap_filled_cells(inputs, run_date, inputs.rules.always_forecast_bins)


def masked_cells(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return :func:`cells_with_training_forecast` with a null forecast for bins that are never forecast."""
    return reports.mask_unforecast_bins(
        cells_with_training_forecast(spark, data_dir, run_date)
    )


def captioned_cells(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Apply short bin captions to the masked cells, giving the daily report without departures or a date stamp."""
    return reports.apply_bin_captions(masked_cells(spark, data_dir, run_date))
