"""Streaming jobs. Each is built from the static inputs, a dedicated folder and its streams, then started by the caller."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shiftledger.operators.classification import filter_by_worked_code
from shiftledger.operators.cleaning import normalize_date_formats
from shiftledger.operators.snapshots import eligible_exports
from shiftledger.plans import derived
from shiftledger.schemas import EXPORT_FIELDS
from shiftledger.sources.dropped_csv import read_records
from shiftledger.sources.inputs import Inputs
from shiftledger.streaming import totals
from shiftledger.streaming.exports import (
    CleanExportsJob,
    stream_export_additions,
    stream_merged_timecards,
)
from shiftledger.streaming.live_table import LiveTable
from shiftledger.streaming.sessions import stream_work_sessions


def clean_exports(inputs: Inputs, folder: str, exports: DataFrame) -> CleanExportsJob:
    """Append eligible export lines to a typed table, quarantining those missing an employee or date."""
    return CleanExportsJob(
        eligible_exports(exports, inputs.rules.excluded_exports), folder
    )


def merged_timecards(inputs: Inputs, folder: str, exports: DataFrame) -> LiveTable:
    """Incrementally merge all eligible exports with the history."""
    return stream_merged_timecards(
        eligible_exports(exports, inputs.rules.excluded_exports), inputs.history, folder
    )


def export_files(inputs: Inputs, folder: str) -> LiveTable:
    """Watch the file share for raw CSV exports and maintain a table of the timecards not in the history."""
    records = read_records(inputs.dropped_exports(f"{folder}/arrivals"), EXPORT_FIELDS)
    return stream_export_additions(
        normalize_date_formats(records, inputs.rules.date_layouts),
        inputs.history,
        folder,
    )


def daily_actuals(inputs: Inputs, folder: str, lines: DataFrame) -> LiveTable:
    """Maintain whole-hour totals per day, bin, station and department."""
    return totals.stream_daily_actuals(
        derived.build_classified_lines(inputs, lines),
        folder,
        inputs.rules.skip_null_hours,
    )


def daily_departures(inputs: Inputs, folder: str, flights: DataFrame) -> LiveTable:
    """Count daily departures, deduplicating flight legs regardless of how late their crew records arrive."""
    return totals.stream_daily_departures(
        derived.build_station_legs(inputs, flights), folder
    )


def hours_per_departure(
    inputs: Inputs, folder: str, lines: DataFrame, flights: DataFrame
) -> LiveTable:
    """Maintain worked hours per departure for each station and day."""
    legs = derived.build_station_legs(inputs, flights)
    return totals.stream_hours_per_departure(
        derived.build_classified_lines(inputs, lines), legs, folder
    )


def forecast_overruns(inputs: Inputs, folder: str, lines: DataFrame) -> LiveTable:
    """Maintain a table of the teams that have exhausted their monthly forecast hours."""
    return totals.stream_forecast_overruns(
        derived.build_classified_lines(inputs, lines),
        derived.build_forecast_rates(inputs),
        folder,
    )


def work_sessions(inputs: Inputs, folder: str, lines: DataFrame) -> LiveTable:
    """Sessionize worked lines into continuous duty periods per employee."""
    return stream_work_sessions(filter_by_worked_code(lines, inputs.lookups), folder)
