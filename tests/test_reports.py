"""Tests for the daily report against hand-calculated values, and for actuals and rate calculations."""

from collections import Counter
from datetime import date

import pytest

from shiftledger import rules, schemas
from shiftledger.analytics.lookup_checks import lookup_problems
from shiftledger.errors import InputError
from shiftledger.operators import forecasts
from shiftledger.operators.actuals import compute_actuals_with_overtime, daily_actuals
from shiftledger.operators.budget import daily_budget
from shiftledger.operators.classification import Lookups, classify_timecards
from shiftledger.operators.flights import daily_departures
from shiftledger.operators.reports import daily_report
from shiftledger.operators.snapshots import merge_snapshots
from shiftledger.storage.scratch import materialize
from tests.building import row_multiset, make_export_rows, line, lookups, table

SUNDAY, MONDAY = "2025-01-05", "2025-01-06"
HISTORY = [line("1", SUNDAY, 7.5), line("9", "2024-02-29", 8)]
EXPORTS = {
    "20250107": [
        line("1", SUNDAY, 9),
        line("2", SUNDAY, 8.25),
        line("2", SUNDAY, 1.75, "X15/DUTY"),
        line("2", SUNDAY, 0.75, "X20/DUTY"),
        line("3", MONDAY, 8, "STD/ILL", dept=200, job="RAMP CLEANER"),
        line("4", MONDAY, 8, "ADDON/MENTOR"),
        line("5", MONDAY, 8, dept=999),
        line("6", MONDAY, 8, job="ANALYST"),
    ],
    "20250106": [
        line("2", SUNDAY, 8, "STD/LEAVE"),
        line("7", SUNDAY, 4, "STD/LEAVE"),
        line("7", SUNDAY, None, "STD/LEAVE"),
    ],
}
HOURS_SHEET = [
    ("AAA", "Ramp", "Total Hours", "3,100"),
    ("AAA", "Ramp", "Training", "62"),
    ("AAA", "Ramp", "Vacation", "155.5"),
    ("BBB", "Cabin", "Sick Hours", "93"),
]
OVERTIME_SHEET = [("AAA", "Ramp Agent", "K1", "62"), ("AAA", "Ramp Chief", "K2", "93")]
OVERTIME_SCHEMA = "station string, job_desc string, job_key string, jan_25 string"


def build_long_forecasts(spark):
    hours_df = table(
        spark,
        HOURS_SHEET,
        "station string, department string, category string, `Jan-25` string",
    )
    overtime_df = table(spark, OVERTIME_SHEET, OVERTIME_SCHEMA)
    return forecasts.hours_forecast_long([hours_df]).unionByName(
        forecasts.overtime_forecast_long([overtime_df])
    )


@pytest.fixture(scope="module")
def report_of(spark):
    merged_df = merge_snapshots(
        table(spark, HISTORY, schemas.TIMECARD_HISTORY_SCHEMA),
        table(spark, make_export_rows(EXPORTS), schemas.TIMECARD_EXPORTS_SCHEMA),
    )
    actuals_df = materialize(
        compute_actuals_with_overtime(classify_timecards(merged_df, lookups(spark))),
        "actuals",
    )
    crew_rows = [
        {
            "flight_no": flight,
            "flight_date": date(2025, 1, 5),
            "departing_city": "AAA",
            "crew_position": position,
        }
        for flight, position in [("1", "CA"), ("1", "CA"), ("2", "CA"), ("3", "FO")]
    ]
    departures_df = daily_departures(
        table(spark, crew_rows, schemas.FLIGHT_HISTORY_SCHEMA), lookups(spark).stations
    )
    rates_df = forecasts.daily_forecast(build_long_forecasts(spark))
    bins = lookups(spark).report_bins()

    def collect_report(**options):
        rows = daily_report(
            actuals_df, rates_df, departures_df, bins, date(2025, 2, 15), **options
        ).collect()
        return {
            (str(row[0]), row.station, row.department, row.as_task_bins): (
                row[6],
                row[7],
                row.dep_flights_per_day,
            )
            for row in rows
        }

    return collect_report


def test_daily_report_matches_hand_calculated_values(report_of):
    cells = report_of()
    assert len(cells) == 2 * 13 * 2 * 2
    assert sum(actual for actual, _, _ in cells.values()) == 25
    assert sum(forecast or 0 for _, forecast, _ in cells.values()) == 109
    assert sum(forecast is None for _, forecast, _ in cells.values()) == 64
    expected = {
        (SUNDAY, "AAA", "RAMP", "Regular"): (15, 100, 2),
        (SUNDAY, "AAA", "RAMP", "OT 1.5"): (1, None, 2),
        (SUNDAY, "AAA", "RAMP", "OT 2.0"): (0, None, 2),
        (SUNDAY, "AAA", "RAMP", "Total OT"): (1, 2, 2),
        (SUNDAY, "AAA", "RAMP", "Vacation"): (0, 0, 2),
        (SUNDAY, "AAA", "RAMP", "Training"): (0, 2, 2),
        (MONDAY, "AAA", "RAMP", "Regular"): (0, 0, None),
        (MONDAY, "AAA", "RAMP", "Training"): (0, 2, None),
        (MONDAY, "BBB", "CLEANER", "Sick"): (8, 3, None),
        (MONDAY, "BBB", "RAMP", "Regular"): (0, 0, None),
    }
    assert {key: cells[key] for key in expected} == expected


def test_always_forecast_includes_days_without_actuals(report_of):
    assert report_of(always_forecast=rules.FORECAST_BINS)[
        MONDAY, "AAA", "RAMP", "Regular"
    ] == (0, 100, None)


def test_hours_are_truncated_after_exact_sum(spark):
    hours_by_day = {
        "2025-01-01": [0.1] * 10,
        "2025-01-02": [-1.5],
        "2025-01-03": [4, None],
        None: [7.5, 8.25],
    }
    lines = [
        line("1", day, hours)
        for day, day_hours in hours_by_day.items()
        for hours in day_hours
    ]
    classified_df = classify_timecards(
        table(spark, lines, schemas.TIMECARD_HISTORY_SCHEMA), lookups(spark)
    )
    assert row_multiset(daily_actuals(classified_df), "actual_hours") == Counter(
        [(1,), (-1,), (None,), (15,)]
    )
    assert row_multiset(
        daily_actuals(classified_df, skip_nulls=True), "actual_hours"
    ) == Counter([(1,), (-1,), (4,), (15,)])


def test_total_overtime_sums_truncated_hours_and_propagates_nulls(spark):
    hours_by_day = {
        1: {"X15": 1.75, "X20": 0.75},
        2: {"X20": 3},
        3: {"X15": None, "X20": 2},
        4: {"STD": 8},
    }
    lines = [
        line("1", f"2025-01-0{day}", hours, f"{rate}/DUTY")
        for day, hours_by_rate in hours_by_day.items()
        for rate, hours in hours_by_rate.items()
    ]
    actuals_df = compute_actuals_with_overtime(
        classify_timecards(
            table(spark, lines, schemas.TIMECARD_HISTORY_SCHEMA), lookups(spark)
        )
    )
    assert sorted(
        (row[0].day, row.as_task_bins, row.actual_hours) for row in actuals_df.collect()
    ) == [
        (1, "Overtime 1.5", 1),
        (1, "Overtime 2.0", 0),
        (1, "Total Overtime", 1),
        (2, "Overtime 2.0", 3),
        (2, "Total Overtime", 3),
        (3, "Overtime 1.5", None),
        (3, "Overtime 2.0", 2),
        (3, "Total Overtime", None),
        (4, "Regular Hours", 8),
    ]


def test_daily_forecast_supports_sum_aggregation(spark):
    rates_df = forecasts.daily_forecast(
        build_long_forecasts(spark), combine="sum", bins=[rules.TOTAL_OVERTIME]
    )
    assert row_multiset(rates_df) == Counter(
        [("AAA", "RAMP", "2025-01", "Total Overtime", 5)]
    )


def test_parse_month_header_accepts_only_supported_formats():
    valid_headers = ["feb_28", "Feb-28", "feb_2028", "28-Feb", "x28_feb", "FEB 2028"]
    assert {forecasts.parse_month_header(header) for header in valid_headers} == {
        (2028, 2)
    }
    assert {
        forecasts.parse_month_header(header)
        for header in ["market", "feb", "feb_202", "total_28"]
    } == {None}


def test_rejects_forecast_sheet_without_month_columns(spark):
    with pytest.raises(InputError, match="no month"):
        forecasts.hours_forecast_long(
            [table(spark, [], "station string, department string, category string")]
        )


def test_job_key_overrides_department_and_null_key_yields_null(spark):
    jobs_df = table(
        spark,
        [("AAA", "Ramp Agent", key, key) for key in ("1", "2", None)],
        OVERTIME_SCHEMA,
    )
    unpivoted_df = forecasts.overtime_forecast_long([jobs_df], overrides={"2": "GS"})
    assert row_multiset(unpivoted_df, "raw_value", "department") == Counter(
        [("1", "RAMP"), ("2", "GS"), (None, None)]
    )


def test_conflicting_budget_day_counts_produce_multiple_rates(spark):
    budget_rows = [
        ("AAA", "GS", month, days, 150.0, None, 0.0, 0.0)
        for month, days in [("1/1/25", 30), ("jan 9 2025", 10)]
    ]
    rates_df = daily_budget(table(spark, budget_rows, schemas.LABOR_BUDGET_SCHEMA))
    expected = [
        ("Regular Hours", 10),
        ("Regular Hours", 30),
        ("Sick Leave", None),
        ("Vacation", 0),
        ("Training", 0),
    ]
    assert row_multiset(rates_df, schemas.BIN, "forecast_hours") == Counter(expected)


def test_strict_lookup_validation_rejects_duplicate_keys(spark):
    valid_lookups = lookups(spark)
    assert row_multiset(lookup_problems(valid_lookups, strict=True)) == Counter(
        [("time_codes", "no_target", "ADDON", "MENTOR", 1)]
    )
    with pytest.raises(InputError, match=r"stations \(100"):
        lookup_problems(
            Lookups(
                valid_lookups.time_codes,
                valid_lookups.hour_bins,
                valid_lookups.stations.union(valid_lookups.stations),
            ),
            strict=True,
        )
