"""Tests for column-level parsing and arithmetic functions."""

import contextlib
import random
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from shiftledger.functions import dates, numbers, text
from shiftledger.functions.aggregates import strict_sum
from shiftledger.functions.headers import column_names, normalize_header_array
from shiftledger.operators.classification import map_title_to_department
from shiftledger.periods import Period
from shiftledger.rules import TitleRule
from tests.building import table


def assert_maps_values(spark, function, expected, data_type="string"):
    df = table(spark, [[value] for value in expected], f"value {data_type}")
    assert dict(df.select("value", function("value")).collect()) == expected


def test_parse_work_date_uses_first_eleven_characters(spark):
    valid = [
        "Jan  5 2025 12:00AM",
        "JAN\xa05\t2025 12:00am",
        "1/5/2025",
        "01/05/2025 0:00",
        "1-5-2025",
        " 1/5/25 ",
    ]
    invalid = [
        "1/5/2025 0:00",
        "2/30/2025",
        "1-5-25",
        "1/5-2025",
        "2025-01-05",
        "Foo 5 2025",
        "1/5/0000",
        "",
        None,
    ]
    assert_maps_values(
        spark,
        dates.parse_work_date,
        dict.fromkeys(valid, date(2025, 1, 5)) | dict.fromkeys(invalid),
    )


def test_parse_timestamp_handles_all_formats_and_preserves_wall_clock_time(spark):
    expected = {
        "Jan  5 2025 12:00AM": datetime(2025, 1, 5, 0, 0),
        "Jan  5 2025 12:30PM": datetime(2025, 1, 5, 12, 30),
        "mAr\xa05\t2025  11:59pm": datetime(2025, 3, 5, 23, 59),
        "May 5 2025 12:05": datetime(2025, 5, 5, 12, 5),
        "1/5/2025 2:30 PM": datetime(2025, 1, 5, 14, 30),
        " 01-05-2025 00:07 ": datetime(2025, 1, 5, 0, 7),
        "1/5/99 06:30AM": datetime(2099, 1, 5, 6, 30),
        "3/10/2024 2:30": datetime(2024, 3, 10, 2, 30),
    }
    invalid = [
        "1/14/2025",
        "1/5/2025 24:00",
        "1/5/2025 13:00PM",
        "1/5/2025 0:30AM",
        "1/5/2025 6:60",
        "########",
    ]
    invalid += [
        "1/5/2025 6:30:15",
        "2/30/2025 6:30",
        "Foo 5 2025 6:30",
        "1,5,2025,6,30",
    ]
    invalid += ["1/5/2025 6:30\nx", "", None]
    assert_maps_values(spark, dates.parse_timestamp, expected | dict.fromkeys(invalid))


def parse_with_strptime(value, time_formats):
    value = " ".join(value.split())
    for date_format in ["%b %d %Y", "%m/%d/%Y", "%m-%d-%Y"]:
        for time_format in time_formats:
            with contextlib.suppress(ValueError):
                if not re.search("[/-] ", value) and not re.search(r":\d(?!\d)", value):
                    with_century = re.sub(r"^(\d+/\d+/)(\d\d)\b", r"\g<1>20\2", value)
                    return datetime.strptime(with_century, date_format + time_format)
    return None


def test_date_and_timestamp_parsers_match_strptime_on_fuzzed_input(spark):
    # Generate synthetic malformed input by injecting random typos into valid strings.
    valid = [
        "Jan  5 2025 12:00AM",
        "Feb 28 2024  6:30PM",
        "1/5/25 2:30 pm",
        "12-31-2024 23:59",
        "01/05/2025 0:00",
    ]
    rng, fuzzed = random.Random(0), set()
    for _ in range(6_000):
        value = rng.choice(valid)
        for _ in range(rng.choice([1, 1, 2])):
            index = rng.randrange(len(value))
            typo = rng.choice(["", *"00112239 \t\xa0/-:aPmM"])
            value = value[:index] + typo + value[index + rng.randrange(2) :]
        fuzzed.add(value)

    expected_times = {
        value: parse_with_strptime(value, [" %I:%M%p", " %I:%M %p", " %H:%M"])
        for value in fuzzed
    }
    assert_maps_values(spark, dates.parse_timestamp, expected_times)
    expected_dates = {
        value: parse_with_strptime(" ".join(value.split())[:11], [""])
        for value in fuzzed
    }
    assert_maps_values(
        spark,
        dates.parse_work_date,
        {value: day and day.date() for value, day in expected_dates.items()},
    )
    assert sum(map(bool, expected_times.values())) > 200


def test_matches_any_requires_full_match_and_treats_only_asterisk_as_wildcard(spark):
    expected = {
        "a/b_1%.csv": True,
        "a/bx1%.csv": False,
        "a/b_12.csv": False,
        "b_1%.csv.tmp": False,
        "x\\y\nz": True,
    }
    assert_maps_values(
        spark,
        lambda path: text.matches_any(F.col(path), ["*_1%.csv", "x\\*z"]),
        expected,
    )


def test_file_date_requires_valid_date_suffix(spark):
    undated = [
        "a_20250230.csv",
        "a_20250105 (2).csv",
        "a20250105.csv",
        "a_20250105.CSV",
        "a_20250105.csv/b.csv",
    ]
    assert_maps_values(
        spark,
        dates.file_date,
        {"x/a_20250105.csv": date(2025, 1, 5)} | dict.fromkeys(undated),
    )


def test_numeric_parsers_accept_only_plain_decimal_notation(spark):
    invalid = dict.fromkeys(
        ["7:30", "8 h", "12d", "1e2", "NaN", ".5", "5.", "８", "NA", "", None]
    )
    hours = {
        " 7.5\t": Decimal("7.5"),
        "+1": 1,
        "-0.0000005": Decimal("-0.000001"),
        "1" * 13: None,
    }
    assert_maps_values(spark, numbers.parse_hours, hours | invalid)
    assert_maps_values(
        spark,
        numbers.parse_double,
        {"0042": 42.0, "310.5": 310.5, "9" * 400: None} | invalid,
    )
    assert_maps_values(
        spark,
        numbers.parse_whole,
        {"510": 510, "-510.00": -510, "510.5": None, "9" * 20: None} | invalid,
    )


def test_parse_planned_hours_accepts_only_unsigned_integers(spark):
    invalid = dict.fromkeys(
        [
            "15.5",
            "16.0",
            "-3",
            "+8",
            "(20)",
            "-",
            "#REF!",
            "2147483648",
            "1 2",
            "12\n",
            "",
            None,
        ]
    )
    assert_maps_values(
        spark,
        numbers.parse_planned_hours,
        {" 1,240 ": 1240, "2147483647": 2**31 - 1, "007": 7} | invalid,
    )


def test_daily_rate_rounds_half_to_even(spark):
    expected = {77.5: 2, 108.5: 4, -77.5: -2, float("inf"): None, None: None}
    assert_maps_values(
        spark, lambda hours: numbers.daily_rate(hours, F.lit(31)), expected, "double"
    )


def test_text_cleaning_normalizes_whitespace_and_null_markers(spark):
    assert_maps_values(spark, text.squish, {"　a \t\xa0b\n": "a b", None: None})
    assert_maps_values(
        spark,
        text.clean_text,
        {" a  b\t": "a  b", "\xa0a\n": "\xa0a\n", " NA ": None, "na": "na", " ": None},
    )


def test_last_matching_title_rule_takes_precedence(spark):
    expected = {
        "RAMP CLEANER": "CLEANER",
        "J9-AGENTSPECIALIST": "GS",
        "J9-AGENTSPECIALIST ": None,
        "Ramp": None,
    }
    assert_maps_values(
        spark,
        lambda title: map_title_to_department(F.col(title)),
        expected | {None: None},
    )
    custom_rules = [TitleRule("FUEL", contains=("FUEL", "TANK"))]
    assert_maps_values(
        spark,
        lambda title: map_title_to_department(F.col(title), custom_rules),
        {"TANKER": "FUEL", "RAMP": None},
    )


def test_strict_running_sum_propagates_nulls(spark):
    daily_hours = table(spark, enumerate([1, 2, None, 4]), "day int, hours int")
    assert [
        row[0]
        for row in daily_hours.select(
            strict_sum("hours", Window.orderBy("day"))
        ).collect()
    ] == [1, 3, None, None]


def test_headers_are_normalized_to_unique_snake_case():
    headers = [
        "Work Detail Hours",
        "Jan-25",
        "1",
        "",
        "Lead's Note",
        "jobDesc",
        "Dept",
        "DEPT",
        "dept_2",
        "Côte",
    ]
    expected = [
        "work_detail_hours",
        "jan_25",
        "x1",
        "x",
        "leads_note",
        "job_desc",
        "dept",
        "dept_2",
        "dept_2_2",
        "c_te",
    ]
    assert column_names(headers) == expected


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text("aAB2_ '-é\n", max_size=4), max_size=8),
        min_size=30,
        max_size=30,
    )
)
def test_spark_and_python_header_normalization_match(spark, header_rows):
    headers = table(spark, [[header] for header in header_rows], "header array<string>")
    for header, names in headers.select(
        "header", normalize_header_array("header")
    ).collect():
        assert names == column_names(header)


@pytest.mark.parametrize(
    ("run_date", "months", "expected"),
    [
        (date(2025, 2, 15), 12, Period(date(2024, 3, 1), date(2025, 2, 28))),
        (date(2024, 12, 31), 12, Period(date(2024, 1, 1), date(2024, 12, 31))),
        (date(2024, 2, 1), 1, Period(date(2024, 2, 1), date(2024, 2, 29))),
    ],
)
def test_rolling_months_spans_full_months_through_run_month(run_date, months, expected):
    assert Period.rolling_months(run_date, months) == expected
