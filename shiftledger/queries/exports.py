"""Queries that clean and merge the daily exports and track their changes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.analytics import changes, export_checks
from shiftledger.operators import cleaning, snapshots
from shiftledger.plans import loading
from shiftledger.plans.corrections import apply_corrections
from shiftledger.plans.daily_run import describe_run, run_daily
from shiftledger.plans.incremental import update_actuals
from shiftledger.queries import DEFAULT_RUN_DATE
from shiftledger.schemas import HOURS, WORK_DATE
from shiftledger.sources.inputs import Inputs
from shiftledger.storage.scratch import materialize, new_scratch_path


def archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the export archive with its filename date and load eligibility."""
    inputs = Inputs(spark, data_dir)
    is_eligible = snapshots.is_eligible_export(
        F.col("file_path"), inputs.rules.excluded_exports
    ).alias("eligible")
    return snapshots.summarize_export_files(inputs.exports).select(
        "file_path", "file_date", is_eligible, "line_count"
    )


def eligible_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw archive lines, excluding dummy files, month-end copies and retired years."""
    return Inputs(spark, data_dir).eligible_exports


def recent_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest daily exports in the archive, ranked by recency."""
    inputs = Inputs(spark, data_dir)
    return snapshots.recent_snapshots(
        inputs.eligible_exports, inputs.rules.recent_exports
    )


def clean_timecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the dates, times and numbers of every export line into typed columns."""
    return cleaning.clean_timecards(Inputs(spark, data_dir).exports)


def sort_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all export lines by work date, then by arrival order."""
    lines = cleaning.clean_timecards(Inputs(spark, data_dir).exports)
    output_columns = [WORK_DATE, "employee_id", HOURS]
    return cleaning.add_date_sort_order(
        lines.select("line_id", *output_columns)
    ).select("line_id", "sort_no", *output_columns)


def merge_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the history with the latest exports, taking each employee-day from exactly one source."""
    return loading.refresh_timecards(
        Inputs(spark, data_dir), new_scratch_path(spark, "refresh")
    )


def export_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation errors of quarantined export lines."""
    quarantined_lines = loading.quarantine_exports(
        Inputs(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return export_checks.explode_validation_errors(quarantined_lines)


def lost_employee_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archived employee-days missing from both the history and the latest exports."""
    inputs = Inputs(spark, data_dir)
    return export_checks.lost_employee_days(
        inputs.history, inputs.eligible_exports, inputs.rules.recent_exports
    )


def export_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in days before timecards first appear in an export."""
    return export_checks.compute_arrival_lag(Inputs(spark, data_dir).eligible_exports)


def employee_day_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the version history of each employee-day across exports."""
    return changes.employee_day_versions(Inputs(spark, data_dir).eligible_exports)


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections in the latest exports that the daily refresh ignores because the history takes precedence."""
    inputs = Inputs(spark, data_dir)
    return changes.ignored_corrections(
        inputs.history, inputs.eligible_exports, inputs.rules.recent_exports
    )


def actuals_restatement(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the daily actuals added, changed or removed since the run one week earlier."""
    inputs = Inputs(spark, data_dir)
    return changes.actuals_restatement(
        inputs.history,
        inputs.eligible_exports,
        inputs.lookups,
        old_run=run_date - timedelta(weeks=1),
        new_run=run_date,
        count=inputs.rules.recent_exports,
        skip_nulls=inputs.rules.skip_null_hours,
    )


def corrected_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a stored copy of the history with employee-days replaced by their exported versions."""
    return apply_corrections(
        Inputs(spark, data_dir), new_scratch_path(spark, "corrections")
    )


def incremental_daily_actuals(
    spark: SparkSession, data_dir: str, runs: int = 3
) -> DataFrame:
    """Load the full archive in arrival order over several incremental runs and return the stored daily actuals."""
    inputs = Inputs(spark, data_dir)
    output_path = new_scratch_path(spark, "incremental")
    files = inputs.eligible_exports.groupBy("file_path").agg(
        F.min("line_id").alias("arrival")
    )
    files = materialize(files, "arrivals")
    for arrival_cutoff in files.approxQuantile(
        "arrival", [run / runs for run in range(1, runs)], 0.01
    ):
        arrived_files = files.filter(F.col("arrival") <= arrival_cutoff)
        update_actuals(
            inputs,
            output_path,
            inputs.exports.join(arrived_files, "file_path", "left_semi"),
        )
    return update_actuals(inputs, output_path)


def restarted_daily_run(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Simulate a restart: stop a daily run at the departures stage, resume it and summarize its stages."""
    inputs = Inputs(spark, data_dir)
    output_path = new_scratch_path(spark, "restart-drill")
    run_daily(
        inputs, output_path, run_date, should_stop=lambda stage: stage == "departures"
    )
    return describe_run(run_daily(inputs, output_path, run_date))
