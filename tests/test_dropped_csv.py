"""Tests for CSV ingestion from the file share, using Python's csv module as the reference."""

import csv
import io
import random
import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from shiftledger.functions.headers import column_names
from shiftledger.queries import files
from shiftledger.schemas import EXPORT_FIELDS, HOURS, WORK_DATE
from shiftledger.sources.dropped_csv import (
    DROPPED_CSV_COLUMNS,
    describe_headers,
    read_records,
    read_with_all_columns,
)
from shiftledger.sources.inputs import Inputs
from shiftledger.sources.share import EXPORT
from tests.building import row_multiset, make_file_table


def parse_csv(content):
    """Parse CSV bytes into a header and a list of records keyed by column name."""
    text = content.decode("utf-8-sig", "replace").replace("\r\n", "\n")
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    trimmed_rows = [
        [field.strip(" \t") for field in record] for record in [header, *records]
    ]
    names = column_names(header)
    return trimmed_rows[0], [
        {n: v for n, v in zip(names, record) if v not in ("", "NA")}
        for record in trimmed_rows[1:]
    ]


def expected_records(contents, columns):
    return Counter(
        (path, record_no, *map(record.get, columns))
        for path, content in contents.items()
        for record_no, record in enumerate(parse_csv(content)[1], 1)
    )


def expected_headers(contents):
    rows = []
    for path, content in contents.items():
        header, records = parse_csv(content)
        for column_no, (raw_name, name) in enumerate(
            zip(header, column_names(header)), 1
        ):
            numeric_matches = [
                re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", record[name])
                for record in records
                if name in record
            ]
            rows.append(
                (
                    path,
                    column_no,
                    raw_name,
                    name,
                    (
                        "empty"
                        if not numeric_matches
                        else "number" if all(numeric_matches) else "text"
                    ),
                )
            )
    return Counter(rows)


@pytest.fixture(scope="module")
def dropped(spark, small_tables):
    return dict(Inputs(spark, small_tables).share.contents(EXPORT).collect())


def test_dropped_records_match_reference(spark, small_tables, dropped):
    assert row_multiset(files.dropped_records(spark, small_tables)) == expected_records(
        dropped, DROPPED_CSV_COLUMNS
    )


def test_dropped_headers_match_reference(spark, small_tables, dropped):
    assert row_multiset(files.dropped_headers(spark, small_tables)) == expected_headers(
        dropped
    )


def test_dropped_timecards_preserve_all_records_and_columns(
    spark, small_tables, dropped
):
    timecards = files.dropped_timecards(spark, small_tables)
    columns_by_path = {
        path: column_names(parse_csv(content)[0]) for path, content in dropped.items()
    }
    expected = {
        (path, record_no): [
            (name, record.get(name))
            for name in columns_by_path[path]
            if name not in EXPORT_FIELDS
        ]
        for path, content in dropped.items()
        for record_no, record in enumerate(parse_csv(content)[1], 1)
    }
    assert {
        row[:2]: [entry[:2] for entry in row.extra_columns]
        for row in timecards.collect()
    } == expected
    assert row_multiset(
        timecards, "file_path", "record_no", "employee_id"
    ) == expected_records(dropped, ["employee_id"])


def test_file_intake_check_reports_row_counts_and_schema_drift(
    spark, small_tables, dropped
):
    results_by_path = {
        row.file_path: row
        for row in files.file_intake_check(spark, small_tables).collect()
    }
    for path, content in dropped.items():
        header, records = parse_csv(content)
        assert results_by_path[path].data_rows == len(records)
        assert results_by_path[path].missing_columns == ",".join(
            sorted(set(EXPORT_FIELDS) - set(column_names(header)))
        )
        assert results_by_path[path].extra_columns == ",".join(
            sorted(set(column_names(header)) - set(EXPORT_FIELDS))
        )


def test_fuzzed_csv_parsing_matches_reference(spark):
    # Generate intentionally malformed CSV files.
    fragments = [
        b'"',
        b'"',
        b",",
        b",",
        b"\n",
        b"\r\n",
        b" ",
        b"a",
        b"b",
        b"1",
        b"NA",
        b"\\",
    ]
    fragments += [b"\xff", b"\xe2\x82", b"\xc3\xa9"]
    rng = random.Random(0)
    prefixes = [b"", b"a,b\n", b'\xef\xbb\xbf"b",,a\r\n']
    contents = {
        str(i): rng.choice(prefixes) + b"".join(rng.choices(fragments, k=i % 40))
        for i in range(1500)
    }
    assert row_multiset(
        read_records(make_file_table(spark, contents), ["a", "b", "x"])
    ) == expected_records(contents, "abx")
    assert row_multiset(
        describe_headers(make_file_table(spark, contents))
    ) == expected_headers(contents)


def test_long_quoted_field_is_not_truncated(spark):
    note = 'a "b",\n' * 200_000 + "end"
    escaped = note.replace('"', '""')
    records = read_records(
        make_file_table(spark, {"long.csv": f'note,n\n"{escaped}",1\n'}), ["note", "n"]
    )
    assert row_multiset(records) == Counter([("long.csv", 1, note, "1")])


def test_preserves_all_columns_with_schema_drift_and_wide_files(spark):
    column_indices = range(3_000)
    contents = {
        "old.csv": "Employee ID,Work Detail Hours,Gate,File Path\n1,7.5,012,here\n",
        "new.csv": "gate,work_summary_work_date,employee_id,Unused\nB4,1/5/2025,2,NA\n",
        "wide.csv": ",".join(f"c{i}" for i in column_indices)
        + "\n"
        + ",".join(map(str, column_indices)),
    }
    rows = read_with_all_columns(make_file_table(spark, contents)).collect()
    assert {
        row.file_path: (row[WORK_DATE], row[HOURS], row.extra_columns) for row in rows
    } == {
        "old.csv": (
            None,
            Decimal("7.5"),
            [("gate", "012", 12.0), ("file_path", "here", None)],
        ),
        "new.csv": (
            date(2025, 1, 5),
            None,
            [("gate", "B4", None), ("unused", None, None)],
        ),
        "wide.csv": (None, None, [(f"c{i}", str(i), i) for i in column_indices]),
    }
