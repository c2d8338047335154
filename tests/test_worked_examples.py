"""Tests for reports and analytics using small inputs and hand-calculated expected results."""

from collections import Counter
from datetime import date, datetime

import pytest

from shiftledger import schemas
from shiftledger.analytics import audits, changes, staffing, trends, variance, workforce
from shiftledger.operators import actuals, reports
from shiftledger.operators.classification import classify_timecards
from shiftledger.periods import Period
from shiftledger.schemas import BIN, WORK_DATE
from tests.building import row_multiset, make_export_rows, line, lookups, table

DAY, REGULAR = "2025-01-05", "Regular Hours"
RATES_SCHEMA = "station string, department string, year_month string, as_task_bins string, forecast_hours long"


@pytest.fixture
def classify(spark):
    return lambda *lines: classify_timecards(
        table(spark, lines, schemas.TIMECARD_HISTORY_SCHEMA), lookups(spark)
    )


def timed_line(employee_id, start, end, **kwargs):
    return line(
        employee_id, DAY, 1, start=f"2025-01-{start}", end=f"2025-01-{end}", **kwargs
    )


def collect_rows(df, *expressions):
    return row_multiset(df.selectExpr(*expressions))


def test_budget_report_repeats_actuals_for_each_matching_rate(spark, classify):
    lines = classify(
        line("1", "2025-01-01", 7.9),
        line("1", "2025-12-31", None),
        line("2", "2024-12-31", 8, dept=200),
    )
    rates = [("AAA", "RAMP", "2025-01", REGULAR, rate) for rate in (3, None)]
    rates += [
        ("AAA", "RAMP", "2025-12", REGULAR, 5),
        ("BBB", "RAMP", "2025-01", REGULAR, 9),
    ]
    bins = lookups(spark).report_bins().filter(f"{BIN} = '{REGULAR}'")
    report = reports.budget_report(
        actuals.daily_actuals(lines),
        table(spark, rates, RATES_SCHEMA),
        bins,
        date(2025, 2, 15),
    )
    expected = [
        ("AAA", 1, 7, 3),
        ("AAA", 1, 7, 0),
        ("AAA", 12, 0, 5),
        ("BBB", 1, 0, 0),
        ("BBB", 12, 0, 0),
    ]
    assert collect_rows(
        report, "station", f"month({WORK_DATE})", reports.MEASURE, "hours"
    ) == Counter(
        (station, month, *measure)
        for station, month, actual, rate in expected
        for measure in (("Actual Hours", actual), ("Forecast Hours", rate))
    )


def test_month_to_date_totals_reset_each_month_and_flags_compare_daily_values(spark):
    daily_hours = [((1, 29), 5, 4), ((1, 30), 4, None), ((1, 31), 4, 4), ((2, 1), 1, 2)]
    rows = [
        (
            date(2025, *month_day),
            "Regular",
            None,
            "RAMP",
            category,
            f"2025-0{month_day[0]}",
            actual,
            forecast,
            None,
            None,
        )
        for month_day, actual, forecast in daily_hours
        for category in ("Worked Hours", "Other")
    ]
    schema = ", ".join(
        [
            f"{WORK_DATE} date",
            *(f"{name} string" for name in reports.REPORT_CELL_KEY[1:]),
        ]
    )
    schema += ", actual_hours long, forecast_hours long, date_data date, dep_flights_per_day long"
    report = reports.month_to_date_report(table(spark, rows, schema)).orderBy(
        reports.MEASURE, WORK_DATE
    )
    assert report.select("hours", "mtd", "red_black").collect() == [
        *[(5, 5, "red"), (4, 9, None), (4, 13, "black"), (1, 1, "black")],
        *[(4, 4, "black"), (None, None, "black"), (4, None, "black"), (2, 2, "black")],
    ]


def test_workgroup_hours_include_all_job_titles_and_truncate_toward_zero(spark):
    lines = [line("1", DAY, 0.6, job="ANALYST")] * 2 + [
        line("1", None, -1.9),
        line("1", DAY, 9, "STD/ILL"),
    ]
    lines += [
        line("2", DAY, 8, dept=200),
        line("2", DAY, None, dept=200),
        line("3", DAY, 8, dept=999),
    ]
    hours = actuals.workgroup_hours(
        table(spark, lines, schemas.TIMECARD_HISTORY_SCHEMA), lookups(spark), ["ILL"]
    )
    expected = [(5, "Apron", 1), (None, "Apron", -1), (5, "Cabin Care", None)]
    assert collect_rows(hours, f"day({WORK_DATE})", "workgroup", "hours") == Counter(
        expected
    )


@pytest.mark.parametrize(("skip_nulls", "subtotal"), [(False, None), (True, 2)])
def test_overtime_bin_with_only_null_hours_stays_null(classify, skip_nulls, subtotal):
    lines = classify(line("1", DAY, None, "X15/DUTY"), line("1", DAY, 2.5, "X20/DUTY"))
    expected = [
        ("Overtime 1.5", None),
        ("Overtime 2.0", 2),
        ("Total Overtime", subtotal),
    ]
    assert row_multiset(
        actuals.compute_actuals_with_overtime(lines, skip_nulls), BIN, "actual_hours"
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("skip_nulls", "expected"),
    [(False, (4.75, -1, 1, 6.5, -0.75)), (True, (4.75, 5, 0, 0, -0.25))],
)
def test_truncation_loss_reconciles_logged_and_reported_hours(
    classify, skip_nulls, expected
):
    lines = classify(
        line("1", DAY, 6.5), line("1", DAY, None), line("1", DAY, -1.75, "STD/ILL")
    )
    assert [row[3:] for row in audits.truncation_loss(lines, skip_nulls).collect()] == [
        expected
    ]


def test_calendar_report_includes_forecasts_on_days_without_actuals(spark, classify):
    lines = classify(
        *(
            line("1", DAY, hours, code)
            for hours, code in [(0.75, "X15/DUTY"), (0.5, "X20/DUTY")]
        )
    )
    rates = table(
        spark, [("AAA", "RAMP", "2025-01", "Total Overtime", 2)], RATES_SCHEMA
    )
    report = reports.calendar_report(
        lines, rates, Period(date(2025, 1, 1), date(2025, 1, 31))
    )
    assert row_multiset(report, "actual_hours", "forecast_hours") == {
        (1.25, 2): 1,
        (0, 2): 30,
        (0, None): 4 * 31,
    }


def test_monthly_variance_keeps_unmatched_actuals_and_forecasts(spark, classify):
    daily_actuals = actuals.daily_actuals(
        classify(line("1", "2024-02-01", 87), line("1", "2024-03-01", None))
    )
    rates = table(
        spark,
        [
            ("AAA", "RAMP", "2024-02", REGULAR, 2),
            ("AAA", "RAMP", "2024-04", REGULAR, 0),
        ],
        RATES_SCHEMA,
    )
    assert [
        row[4:]
        for row in variance.monthly_variance(daily_actuals, rates)
        .orderBy("year_month")
        .collect()
    ] == [
        ("both", 87, 58, 29, 0.5),
        ("actual_only", 0, None, None, None),
        ("forecast_only", 0, 0, 0, None),
    ]


def test_year_over_year_carries_prior_ytd_across_missing_months(classify):
    hours_by_month = {"2023-01": 10, "2023-12": 5, "2024-01": 15, "2024-02": 1}
    daily_actuals = actuals.daily_actuals(
        classify(
            *(
                line("1", f"{month}-01", hours)
                for month, hours in hours_by_month.items()
            )
        )
    )
    assert [
        row[4:]
        for row in trends.compute_year_over_year(daily_actuals)
        .orderBy("year_month")
        .collect()
    ] == [
        (10, 10, 0, 0, None),
        (5, 15, 0, 0, None),
        (15, 15, 10, 10, 0.5),
        (1, 16, 0, 10, None),
    ]


def test_hourly_staffing_splits_lines_into_hourly_buckets_across_midnight(classify):
    lines = [timed_line("1", "05 23:30", "06 01:00")] * 2 + [
        timed_line(None, "06 00:45", "06 01:15")
    ]
    hourly_staffing = staffing.hourly_staffing(
        classify(*lines, timed_line("2", "05 06:00", "06 06:01"))
    )
    expected = [(23, 60, 1), (0, 135, 1), (1, 15, 0)]
    assert collect_rows(
        hourly_staffing, "hour(hour_start)", "staff_minutes", "headcount"
    ) == Counter(expected)


def test_staff_at_departure_uses_inclusive_start_and_exclusive_end(spark, classify):
    lines = [
        timed_line("1", "05 06:30", "05 08:00"),
        timed_line("1", "05 06:00", "05 07:00"),
    ]
    lines += [
        timed_line("2", "05 06:30", "05 07:00", job="CLEANER"),
        timed_line("3", "05 05:00", "05 06:30"),
    ]
    base_leg = {"departing_city": "AAA", "sched_departure_date": date(2025, 1, 5)}
    legs = [
        base_leg | {"sched_departure_time_raw": time}
        for time in ("630", "06:30", "0800", "2400", None)
    ]
    staff_counts = staffing.staff_at_departure(
        classify(*lines), table(spark, legs, schemas.FLIGHT_HISTORY_SCHEMA)
    )
    assert sorted(staff_counts.collect()) == [
        ("AAA", datetime(2025, 1, 5, 6, 30), 2, 2, 1),
        ("AAA", datetime(2025, 1, 5, 8), 1, 0, 0),
    ]


def test_sick_spell_spans_days_off_and_ends_at_reversed_sick_day(classify):
    sick_entries = [(1, 8), (4, 2), (5, 8), (5, -8), (6, 3)]
    lines = [
        line("1", f"2025-01-0{day}", hours, "STD/ILL") for day, hours in sick_entries
    ]
    spells = workforce.sick_spells(classify(*lines, line("1", "2025-01-04", 6)))
    result = collect_rows(
        spells,
        "day(first_date)",
        "day(last_date)",
        "sick_days",
        "sick_hours",
        "day(return_date)",
    )
    assert result == Counter([(1, 4, 2, 10, 5), (6, 6, 1, 3, None)])


def test_adjacent_punches_do_not_overlap(classify):
    nested = [
        timed_line("1", "05 06:00", "05 10:00"),
        *[timed_line("1", "05 07:00", "05 08:00")] * 2,
    ]
    adjacent = [
        timed_line("2", "05 06:00", "05 07:00:59"),
        timed_line("2", "05 07:00", "05 08:00"),
    ]
    overlaps = audits.overlapping_punches(classify(*nested, *adjacent))
    assert overlaps.collect() == [("1", date(2025, 1, 5), 3, 360, 240, 120)]


def test_headcount_carries_forward_over_gaps_and_breaks_ties_by_lowest_station(
    classify,
):
    assignments = [("1", 1, 100), ("1", 1, 200), ("1", 3, 200), ("2", 1, 100)]
    lines = classify(
        *(
            line(employee_id, f"2025-0{month}-05", 8, dept=dept)
            for employee_id, month, dept in assignments
        )
    )
    assert sorted(
        workforce.headcount_movements(lines).drop("department").collect()
    ) == [
        ("2025-01", "AAA", 0, 2, 0, 0, 0, 2),
        ("2025-02", "AAA", 2, 0, 0, 0, 1, 1),
        ("2025-03", "AAA", 1, 0, 0, 1, 0, 0),
        ("2025-03", "BBB", 0, 0, 1, 0, 0, 1),
    ]


def test_versioning_detects_duplicate_count_changes_and_ignores_row_order(spark):
    work_line = line("1", DAY, 4)
    sick_line = line("1", DAY, None, "STD/ILL")
    files = {
        "20250106": [work_line, sick_line],
        "20250107": [sick_line, work_line],
        "20250108": [work_line, work_line, sick_line],
        "undated": [work_line],
    }
    versions = changes.employee_day_versions(
        table(spark, make_export_rows(files), schemas.TIMECARD_EXPORTS_SCHEMA)
    )
    result = collect_rows(
        versions,
        "version_no",
        "day(valid_from)",
        "day(valid_to)",
        "file_count",
        "line_count",
        "hours",
    )
    assert result == Counter([(1, 6, 8, 2, 2, 4), (2, 8, None, 1, 3, 8)])


def test_restatement_reports_inserts_updates_and_deletes(spark):
    files = {
        "20250106": [
            line("2", DAY, 2),
            line("2", DAY, 8, "STD/ILL"),
            line("3", DAY, 1.2, "X15/DUTY"),
        ],
        "20250107": [
            line("2", DAY, None),
            line("2", DAY, 8, "STD/LEAVE"),
            line("3", DAY, 1.9, "X15/DUTY"),
        ],
    }
    history = table(spark, [line("1", DAY, 1)], schemas.TIMECARD_HISTORY_SCHEMA)
    exports = table(spark, make_export_rows(files), schemas.TIMECARD_EXPORTS_SCHEMA)
    restatement = changes.actuals_restatement(
        history, exports, lookups(spark), date(2025, 1, 6), date(2025, 1, 7)
    )
    expected = [
        (REGULAR, "update", 3, None),
        ("Sick Leave", "delete", 8, None),
        ("Vacation", "insert", None, 8),
    ]
    assert row_multiset(
        restatement, BIN, "change_type", "old_hours", "new_hours"
    ) == Counter(expected)
