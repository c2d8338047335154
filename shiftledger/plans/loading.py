"""Timecard ingestion jobs: the one-off backfill, the daily refresh and the quarantine of invalid lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shiftledger.analytics.export_checks import with_validation_errors
from shiftledger.operators.cleaning import clean_timecards, add_raw_struct
from shiftledger.operators.snapshots import append_exports
from shiftledger.plans import derived
from shiftledger.plans.outputs import resolve_output_path, overwrite_table
from shiftledger.schemas import EXPORT_FIELDS
from shiftledger.sinks.csv_files import write_csv, write_snapshot
from shiftledger.sources.inputs import Inputs
from shiftledger.sources.share import WORKBOOK
from shiftledger.sources.workbooks import (
    decode_workbooks,
    extract_records_with_typed_dates,
    get_unreadable_workbooks,
    extract_records,
)
from shiftledger.storage.scratch import materialize


def _decode_and_record_failures(files: DataFrame, failures_path: str) -> DataFrame:
    decoded_blocks = materialize(decode_workbooks(files), "workbook-rows")
    overwrite_table(get_unreadable_workbooks(decoded_blocks), failures_path)
    return decoded_blocks


def load_workbooks(inputs: Inputs, output: str) -> DataFrame:
    """Decode the share's workbooks once, listing those that fail in ``unreadable_workbooks`` and going on."""
    return _decode_and_record_failures(
        inputs.share.contents(WORKBOOK),
        resolve_output_path(inputs, output, "unreadable_workbooks"),
    )


def load_station_workbooks(inputs: Inputs, output: str) -> DataFrame:
    """Build ``station_timecards``, partitioned by month, from workbooks that store dates as date cells or text.

    Unreadable workbooks are recorded in ``unreadable_station_workbooks``.
    """
    decoded_blocks = _decode_and_record_failures(
        inputs.station_workbooks,
        resolve_output_path(inputs, output, "unreadable_station_workbooks"),
    )
    lines = clean_timecards(
        extract_records_with_typed_dates(decoded_blocks, inputs.rules.date_layouts)
    )
    return overwrite_table(
        lines,
        resolve_output_path(inputs, output, "station_timecards"),
        "year_month",
        rebalance=True,
    )


def backfill_history(inputs: Inputs, output: str) -> DataFrame:
    """Build ``backfilled_history``, divided by month, from the month-end workbooks. Repeated lines stay."""
    lines = clean_timecards(
        extract_records(load_workbooks(inputs, output), EXPORT_FIELDS)
    )
    return overwrite_table(
        lines,
        resolve_output_path(inputs, output, "backfilled_history"),
        "year_month",
        rebalance=True,
    )


def refresh_timecards(
    inputs: Inputs, output: str, file_count: int | None = None
) -> DataFrame:
    """Write the history plus the latest exports as gzipped CSV to ``refreshed_timecards``.

    The history is left as it is. ``file_count`` overrides the number of exports in the rules.
    """
    merged = append_exports(
        inputs.history,
        materialize(derived.load_export_additions(inputs, file_count), "additions"),
    )
    write_csv(
        merged,
        resolve_output_path(inputs, output, "refreshed_timecards"),
        compressed=True,
    )
    return merged


def archive_history(inputs: Inputs, output: str, run_date: date) -> str:
    """Write a gzipped CSV snapshot of the history to ``history_archive`` and return the archive path.

    Overwrites any existing snapshot for ``run_date``.
    """
    archive_path = resolve_output_path(inputs, output, "history_archive")
    write_snapshot(inputs.history, archive_path, run_date)
    return archive_path


def quarantine_exports(inputs: Inputs, output: str) -> DataFrame:
    """Route export lines to the ``status=accepted`` and ``status=quarantined`` partitions of ``checked_exports``.

    A single write produces both partitions, so each line appears in exactly one. Returns the
    quarantined lines with their validation errors (``faults``) and original text (``raw``).
    """
    lines = clean_timecards(add_raw_struct(inputs.exports))
    validated_lines = with_validation_errors(lines, inputs.time_codes, inputs.stations)
    lines_with_status = validated_lines.selectExpr(
        "* EXCEPT (raw)",
        "if(size(faults) > 0, raw, NULL) AS raw",
        "if(size(faults) > 0, 'quarantined', 'accepted') AS status",
    )
    stored_lines = overwrite_table(
        lines_with_status,
        resolve_output_path(inputs, output, "checked_exports"),
        partition_by="status",
    )
    return stored_lines.filter("status = 'quarantined'").drop("status")
