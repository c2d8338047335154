"""Jobs that publish reports. Each overwrites its previous export and returns the exported rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.aggregates import sum_or_zero
from shiftledger.functions.headers import snake_case
from shiftledger.operators import actuals, reports
from shiftledger.operators.budget import daily_budget
from shiftledger.operators.relational import union_by_name
from shiftledger.plans import derived
from shiftledger.plans.outputs import (
    resolve_output_path,
    overwrite_table,
    overwrite_changed_partitions,
)
from shiftledger.rules import BROAD_CATEGORIES
from shiftledger.schemas import WORK_DATE
from shiftledger.sinks.workbooks import export_workbooks, serial_to_date
from shiftledger.sources.file_tree import load_files
from shiftledger.sources.inputs import Inputs
from shiftledger.sources.workbooks import decode_workbooks, extract_records
from shiftledger.storage.scratch import materialize


def _resolve_workbook_folder(inputs: Inputs, output: str, name: str) -> str:
    return resolve_output_path(inputs, output, f"{name}_workbooks")


def _publish_report(
    inputs: Inputs, output: str, name: str, report: DataFrame
) -> DataFrame:
    """Write a report, already partitioned by station, to the table ``name`` and to one workbook per station."""
    stored_report = overwrite_table(report, resolve_output_path(inputs, output, name))
    export_workbooks(
        report,
        _resolve_workbook_folder(inputs, output, name),
        name,
        already_grouped=True,
    )
    return stored_report


def publish_daily_report(inputs: Inputs, output: str, run_date: date) -> DataFrame:
    """Merge the latest exports, store the months that changed in ``merged_timecards``, and publish ``daily_report``."""
    merged_path = resolve_output_path(inputs, output, "merged_timecards")
    merged = overwrite_changed_partitions(
        derived.merged_timecards(inputs), merged_path, "year_month"
    )
    return _publish_report(
        inputs, output, "daily_report", derived.daily_report(inputs, merged, run_date)
    )


def publish_budget_report(inputs: Inputs, output: str, run_date: date) -> DataFrame:
    """Publish ``budget_report``, comparing the merged timecards with the budget for the year of ``run_date``."""
    daily_actuals = materialize(
        derived.daily_actuals(inputs, derived.merged_timecards(inputs)), "actuals"
    )
    report = reports.budget_report(
        daily_actuals,
        daily_budget(inputs.budget),
        inputs.lookups.report_bins(),
        run_date,
    )
    return _publish_report(inputs, output, "budget_report", report)


def publish_workgroup_hours(inputs: Inputs, output: str) -> DataFrame:
    """Publish ``workgroup_hours``, aggregating the full history by workgroup."""
    excluded_codes = inputs.rules.workgroup_excluded_codes
    skip_nulls = inputs.rules.skip_null_hours
    hours = actuals.workgroup_hours(
        inputs.history, inputs.lookups, excluded_codes, skip_nulls
    )
    stored_hours = overwrite_table(
        hours, resolve_output_path(inputs, output, "workgroup_hours")
    )
    export_workbooks(
        stored_hours,
        _resolve_workbook_folder(inputs, output, "workgroup_hours"),
        "workgroup_hours",
    )
    return stored_hours


def publish_month_to_date(inputs: Inputs, output: str, run_date: date) -> DataFrame:
    """Write ``month_to_date``, partitioned into worked, unworked and training hours."""
    report = reports.month_to_date_report(
        derived.daily_report(inputs, derived.merged_timecards(inputs), run_date)
    )
    return overwrite_table(
        report,
        resolve_output_path(inputs, output, "month_to_date"),
        partition_by="broad_cat",
    )


def export_month_to_date(inputs: Inputs, output: str, run_date: date) -> DataFrame:
    """Write ``month_to_date``, export workbooks of worked, unworked and training hours, and return a file manifest."""
    report = publish_month_to_date(inputs, output, run_date)

    def export_category(category: str) -> DataFrame:
        name = snake_case(category)
        category_rows = report.filter(F.col("broad_cat") == category)
        manifest = export_workbooks(
            category_rows, _resolve_workbook_folder(inputs, output, name), name
        )
        return manifest.select(F.lit(category).alias("broad_cat"), "*")

    return union_by_name(map(export_category, BROAD_CATEGORIES))


def export_daily_actuals(inputs: Inputs, output: str) -> DataFrame:
    """Export the daily actuals to ``daily_actuals_workbooks`` and return control totals read back from each file."""
    folder = _resolve_workbook_folder(inputs, output, "daily_actuals")
    manifest = export_workbooks(derived.daily_actuals(inputs), folder, "daily_actuals")
    files = load_files(manifest.select(F.col("file_name").alias("file_path")), folder)
    records = extract_records(
        decode_workbooks(files, sheet_count=None), [WORK_DATE, "actual_hours"]
    )
    work_date = serial_to_date(F.col(WORK_DATE))
    totals = records.groupBy(F.col("file_path").alias("file_name")).agg(
        F.count("*").alias("data_rows"),
        F.count_if(F.isnull("actual_hours")).alias("null_rows"),
        sum_or_zero(F.col("actual_hours").cast("long")).alias("actual_hours"),
        F.min(work_date).alias("first_date"),
        F.max(work_date).alias("last_date"),
    )
    return totals.join(
        manifest.select("station", "file_name"), "file_name", "right"
    ).select("station", *totals.columns)
