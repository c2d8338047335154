"""Derived tables shared by multiple jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from shiftledger.operators import actuals, flights, forecasts, reports, snapshots
from shiftledger.operators.classification import classify_timecards
from shiftledger.sources.inputs import Inputs
from shiftledger.storage.scratch import materialize


def load_export_additions(inputs: Inputs, file_count: int | None = None) -> DataFrame:
    """Load the lines that the latest exports add to the history. ``file_count`` overrides the configured count."""
    export_count = inputs.rules.recent_exports if file_count is None else file_count
    exports = inputs.needed_exports(
        lambda files: snapshots.recent_snapshots(files, export_count)
    )
    return snapshots.get_export_additions(inputs.history, exports, export_count)


def merged_timecards(inputs: Inputs) -> DataFrame:
    """Merge the history with the latest exports."""
    return snapshots.append_exports(inputs.history, load_export_additions(inputs))


def build_classified_lines(inputs: Inputs, lines: DataFrame | None = None) -> DataFrame:
    """Classify timecard ``lines`` (the history by default) using the lookup tables."""
    return classify_timecards(
        inputs.history if lines is None else lines, inputs.lookups
    )


def _build_classified_hours(inputs: Inputs, lines: DataFrame | None) -> DataFrame:
    return actuals.aggregate_classified_hours(
        inputs.history if lines is None else lines, inputs.lookups
    )


def daily_actuals(inputs: Inputs, lines: DataFrame | None = None) -> DataFrame:
    """Aggregate ``lines`` (the history by default) into whole hours per report cell."""
    return actuals.daily_actuals(
        _build_classified_hours(inputs, lines), inputs.rules.skip_null_hours
    )


def build_actuals_with_overtime(
    inputs: Inputs, lines: DataFrame | None = None
) -> DataFrame:
    """Build the daily actuals, including the overtime subtotal."""
    return actuals.compute_actuals_with_overtime(
        _build_classified_hours(inputs, lines), inputs.rules.skip_null_hours
    )


def build_hours_forecast_cells(inputs: Inputs) -> DataFrame:
    """Unpivot the hours forecasts to one row per cell."""
    rules = inputs.rules
    return forecasts.hours_forecast_long(
        inputs.hours_sheets, rules.forecast_departments, rules.forecast_categories
    )


def build_overtime_forecast_cells(inputs: Inputs) -> DataFrame:
    """Unpivot the overtime forecasts to one row per cell."""
    rules = inputs.rules
    return forecasts.overtime_forecast_long(
        inputs.overtime_sheets, rules.forecast_titles, rules.job_key_overrides
    )


def build_forecast_cells(inputs: Inputs) -> DataFrame:
    """Union the hours and overtime forecast cells."""
    return build_hours_forecast_cells(inputs).unionByName(
        build_overtime_forecast_cells(inputs)
    )


def build_forecast_rates(inputs: Inputs) -> DataFrame:
    """Compute forecast hours per day."""
    return forecasts.daily_forecast(
        build_forecast_cells(inputs), inputs.rules.combine_forecasts
    )


def build_station_legs(
    inputs: Inputs, crew_records: DataFrame | None = None
) -> DataFrame:
    """Return the flight legs in ``crew_records`` (the flight history by default) that depart from a listed station."""
    crew_records = inputs.flights if crew_records is None else crew_records
    return flights.get_station_legs(
        crew_records,
        inputs.stations,
        inputs.rules.flights_after,
        inputs.rules.crew_position,
    )


def build_departures(inputs: Inputs) -> DataFrame:
    """Count departing flight legs per day and station."""
    return flights.count_departures(build_station_legs(inputs))


def daily_report(inputs: Inputs, lines: DataFrame, run_date: date) -> DataFrame:
    """Build the daily report from merged timecard lines, scanning them only once."""
    daily_actuals = materialize(build_actuals_with_overtime(inputs, lines), "actuals")
    return build_report_from_aggregates(
        inputs,
        daily_actuals,
        build_forecast_rates(inputs),
        build_departures(inputs),
        run_date,
    )


def build_report_from_aggregates(
    inputs: Inputs,
    daily_actuals: DataFrame,
    forecast_rates: DataFrame,
    departures: DataFrame,
    run_date: date,
) -> DataFrame:
    """Build the daily report from materialized actuals, daily forecast rates and departures."""
    bins = inputs.lookups.report_bins()
    rules = inputs.rules
    return reports.daily_report(
        daily_actuals,
        forecast_rates,
        departures,
        bins,
        run_date,
        rules.report_months,
        rules.always_forecast_bins,
    )
