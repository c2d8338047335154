"""Queries for file share ingestion and for CSV and XLSX exports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.aggregates import total_hours
from shiftledger.functions.dates import year_month
from shiftledger.operators.cleaning import clean_numeric_fields
from shiftledger.plans import loading, publishing, rebuilding
from shiftledger.queries import DEFAULT_RUN_DATE
from shiftledger.schemas import EXPORT_FIELDS, WORK_DATE
from shiftledger.sinks.csv_files import RUN_STAMP, read_csv, read_snapshots, write_csv
from shiftledger.sources import dropped_csv, workbooks
from shiftledger.sources.inputs import Inputs
from shiftledger.sources.intake import check_intake
from shiftledger.sources.share import EXPORT, WORKBOOK
from shiftledger.storage.scratch import new_scratch_path


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file on the share with its filename date and whether it is an input."""
    return Inputs(spark, data_dir).share.manifest()


def file_intake_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each incoming file is readable and complete."""
    return check_intake(Inputs(spark, data_dir).share)


def dropped_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of each incoming CSV file with their snake_case names and inferred types."""
    return dropped_csv.describe_headers(Inputs(spark, data_dir).share.contents(EXPORT))


def dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all incoming CSV files as strings, aligned by column name."""
    return dropped_csv.read_records(Inputs(spark, data_dir).share.contents(EXPORT))


def dropped_timecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all incoming CSV files into one typed DataFrame with the union of their columns."""
    return dropped_csv.read_with_all_columns(
        Inputs(spark, data_dir).share.contents(EXPORT)
    )


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the typed cells from the first sheet of every month-end workbook."""
    return workbooks.extract_cells(
        loading.load_workbooks(
            Inputs(spark, data_dir), new_scratch_path(spark, "workbooks")
        )
    )


def workbook_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all month-end workbook rows, normalizing numeric types across files and leaving dates unparsed."""
    blocks = workbooks.decode_workbooks(
        Inputs(spark, data_dir).share.contents(WORKBOOK)
    )
    return clean_numeric_fields(workbooks.extract_records(blocks, EXPORT_FIELDS))


def backfill_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the cleaned timecard history from the month-end workbooks."""
    return loading.backfill_history(
        Inputs(spark, data_dir), new_scratch_path(spark, "backfill")
    )


def station_timecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned timecards from station workbooks, which store dates as date cells or long-form text."""
    return loading.load_station_workbooks(
        Inputs(spark, data_dir), new_scratch_path(spark, "station-workbooks")
    )


def rebuilt_timecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the month-end workbooks with all incoming exports, keeping the union of their columns."""
    return rebuilding.rebuild_timecards(
        Inputs(spark, data_dir), new_scratch_path(spark, "rebuild")
    )


def history_via_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the history through CSV and return it as a downstream job would read it."""
    history = Inputs(spark, data_dir).history
    output_path = new_scratch_path(spark, "history-csv")
    write_csv(history, output_path, compressed=True)
    return read_csv(spark, output_path, history.schema)


def dated_copy_totals(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute monthly totals per history snapshot after archiving the previous day once and the run date twice."""
    inputs = Inputs(spark, data_dir)
    output_path = new_scratch_path(spark, "history-archive")
    for snapshot_date in (run_date - timedelta(days=1), run_date, run_date):
        archive_path = loading.archive_history(inputs, output_path, snapshot_date)
    snapshots = read_snapshots(spark, archive_path, inputs.history.schema)
    monthly_groups = snapshots.groupBy(
        RUN_STAMP, year_month(WORK_DATE).alias("year_month")
    )
    return monthly_groups.agg(
        F.count("*").alias("line_count"), total_hours().alias("hours")
    )


def exported_workbook_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the daily actuals and return the totals for each station's workbook."""
    return publishing.export_daily_actuals(
        Inputs(spark, data_dir), new_scratch_path(spark, "actuals-export")
    )


def category_workbooks(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Export the worked, unworked and training reports and report the rows written to each station's workbook."""
    output_path = new_scratch_path(spark, "category-export")
    return publishing.export_month_to_date(
        Inputs(spark, data_dir), output_path, run_date
    ).drop("file_name")
