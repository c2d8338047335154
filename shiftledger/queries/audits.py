"""Data quality queries for lookups, timecards and forecasts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shiftledger.analytics import audits, lookup_checks, lookup_revisions
from shiftledger.operators.classification import filter_by_worked_code
from shiftledger.plans import derived
from shiftledger.sources import lookup_sheets
from shiftledger.sources.inputs import Inputs


def lookup_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lookup keys that would duplicate, misattribute or drop hours."""
    return lookup_checks.lookup_problems(Inputs(spark, data_dir).lookups)


def lookup_sheet_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the entries of the side-by-side time code and bin tables in each planner code sheet."""
    return lookup_sheets.split_sheets(Inputs(spark, data_dir).code_sheets)


def lookup_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical hours each bin would gain or lose under the latest code sheet."""
    inputs = Inputs(spark, data_dir)
    latest_entries = lookup_sheets.get_latest_entries(inputs.code_sheets)
    revised_lookups = replace(
        inputs.lookups,
        **{
            name: lookup_sheets.extract_lookup(latest_entries, name)
            for name in lookup_sheets.LOOKUP_COLUMNS
        },
    )
    return lookup_revisions.compute_change_impact(
        inputs.history, inputs.lookups, revised_lookups
    )


def dropped_hours_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all history lines by whether they were reported or which step dropped them."""
    inputs = Inputs(spark, data_dir)
    return lookup_checks.line_fates(inputs.history, inputs.lookups)


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find code pairs, cost centres and job titles with no matching lookup entry or rule."""
    inputs = Inputs(spark, data_dir)
    return lookup_checks.unmapped_values(inputs.history, inputs.lookups)


def truncation_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile logged and reported hours, breaking down the difference by cause."""
    inputs = Inputs(spark, data_dir)
    return audits.truncation_loss(
        derived.build_classified_lines(inputs), inputs.rules.skip_null_hours
    )


def overlapping_punches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee-days where overlapping punches cause the same minutes to be paid twice."""
    inputs = Inputs(spark, data_dir)
    return audits.overlapping_punches(
        filter_by_worked_code(inputs.history, inputs.lookups)
    )


def daily_hours_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily actuals that are outliers for their team, bin and weekday."""
    return audits.find_daily_outliers(derived.daily_actuals(Inputs(spark, data_dir)))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of employee-days, stratified by station and month."""
    return audits.sample_employee_days(
        derived.build_classified_lines(Inputs(spark, data_dir))
    )


def forecast_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast cell with the mean that replaces it and its rejection status."""
    return audits.forecast_cell_audit(
        derived.build_forecast_cells(Inputs(spark, data_dir))
    )
