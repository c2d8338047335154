"""Tests for raw input ingestion: date cells, custom date formats, undeclared columns and side-by-side lookups."""

import os
from collections import Counter
from datetime import date, datetime

from shiftledger import schemas
from shiftledger.plans import derived, loading, rebuilding
from shiftledger.queries import audits
from shiftledger.sources.inputs import Inputs
from tests.building import (
    row_multiset,
    line,
    save_files,
    save_inputs,
    make_sheet_xml,
    make_workbook,
)

DAY = date(2025, 1, 5)
TIME_CODES_CSV = """Key,AS Categories,broad_cat,,hour_type_name,time_code_name,AS_Code_Key
1,Regular Hours,Worked Hours,,STD,DUTY,1
,,,note,STD,ILL,06
06,Vacation,Unworked Hours,,NA,,
,,,,X15,DUTY,6
"""


def test_dates_are_parsed_from_all_cell_types(spark, tmp_path):
    cases = [
        (45662.75, DAY, datetime(2025, 1, 5, 18)),
        (45661.9999999, DAY, datetime(2025, 1, 5)),
        (61, date(1900, 3, 1), datetime(1900, 3, 1)),
        (60.5, None, None),
        (2958466, None, None),
        (1e300, None, None),
        ("Jan  5 2025  6:30AM", DAY, datetime(2025, 1, 5, 6, 30)),
        (" JANUARY  05, 2025 14:30", DAY, datetime(2025, 1, 5, 14, 30)),
        ("jan 5, 2025", DAY, None),
        ("10.03.2024 02:30", date(2024, 3, 10), datetime(2024, 3, 10, 2, 30)),
        ("Janu 5, 2025", None, None),
        ("February 30, 2025", None, None),
        ("1/5/2025 0:00", None, datetime(2025, 1, 5)),
        ("2025-01-05", None, None),
        ("#N/A", None, None),
    ]
    header = ["Work Summary Work Date", "Work Detail Start Time"]
    iso_cells = "<row>" + '<c t="d"><v>2025-01-05T06:30:15Z</v></c>' * 2 + "</row>"
    files = {
        "station_workbooks/a/usual.xlsx": make_workbook(
            make_sheet_xml(header, *([value] * 2 for value, _, _ in cases))
        ),
        "station_workbooks/b.xlsx": make_workbook(
            make_sheet_xml(header, [44200, 44200.5]) + iso_cells,
            settings='<workbookPr date1904="true"/>',
        ),
        "station_workbooks/cut.xlsx": "PK",
        "station_workbooks/~$b.xlsx": "lock",
        "rules.toml": 'date_layouts = ["dd.MM.yyyy HH:mm"]',
    }
    lines = loading.load_station_workbooks(
        Inputs(spark, save_files(tmp_path / "in", files)), str(tmp_path)
    )
    actual = (
        lines.orderBy("file_path", "row_no")
        .select(schemas.WORK_DATE, schemas.LINE_START)
        .collect()
    )
    expected_date1904 = [
        (DAY, datetime(2025, 1, 5, 12)),
        (DAY, datetime(2025, 1, 5, 6, 30, 15)),
    ]
    assert actual == [case[1:] for case in cases] + expected_date1904
    assert row_multiset(
        spark.read.parquet(str(tmp_path / "unreadable_station_workbooks")), "file_path"
    ) == {("cut.xlsx",): 1}


def test_daily_merge_supports_keep_all_columns_and_custom_date_formats(spark, tmp_path):
    header = "Employee ID,Work Summary Work Date,Work Detail Start Time,Station\n"
    files = {
        "timecard_history.csv": "Approver,"
        + ",".join(schemas.TIMECARD_HISTORY_SCHEMA.names)
        + f"\nlead,1,{DAY}\n",
        "timecard_exports/a_20250107.csv": header
        + '2,"January 5, 2025","March 10, 2024 2:30",HUB\n',
        "rules.toml": 'keep_all_columns = true\ndate_layouts = ["MMMM d, yyyy", "MMMM d, yyyy H:mm"]',
    }
    merged = derived.merged_timecards(Inputs(spark, save_files(tmp_path, files)))
    assert row_multiset(
        merged, schemas.WORK_DATE, schemas.LINE_START, "approver", "station_in_file"
    ) == Counter(
        [(DAY, None, "lead", None), (DAY, datetime(2024, 3, 10, 2, 30), None, "HUB")]
    )


def test_rebuild_preserves_undeclared_columns_from_all_sources(spark, tmp_path):
    header = [
        "Approved",
        "Employee ID",
        "Filter Date",
        1,
        "Work Summary Work Date",
        "Bonus",
    ]
    rows = [[" yes", 1, "x", 1, "1/5/2025", 2.5], ["#N/A", None, "x", 2]]
    csv_header = "Employee ID,Work Summary Work Date"
    files = {
        "share_files/month_end/final/jan.xlsx": make_workbook(
            make_sheet_xml(header, *rows)
        ),
        "share_files/drops/a_20250107.csv": f"{csv_header},Gate\n1,1/5/2025,A\n2,1/5/2025,7\nNA,,B\n",
        "share_files/drops/a_20250106.csv": f"{csv_header}\n2,1/5/2025\n3,1/5/2025\n",
        "timecard_history.csv": "Approver,"
        + ",".join(schemas.TIMECARD_HISTORY_SCHEMA.names)
        + f"\nlead,2,{DAY}\n",
    }
    inputs = Inputs(spark, save_files(tmp_path / "in", files))

    def run_rebuild(**options):
        lines = rebuilding.rebuild_timecards(
            inputs, str(tmp_path / "out"), **options
        ).orderBy("employee_id")
        return lines.select("employee_id", "line_no", "extra_columns").collect()

    assert run_rebuild() == [
        (None, 3, [("approved", None, None), ("bonus", None, None)]),
        ("1", 2, [("approved", " yes", None), ("bonus", None, 2.5)]),
        ("2", 2, [("gate", "7", 7.0)]),
        ("3", 2, []),
    ]
    with_stored_history = run_rebuild(stored_history=True)
    assert with_stored_history[1:3] == [
        ("1", 1, [("gate", "A", None)]),
        ("2", None, [("approver", "lead", None)]),
    ]


def test_single_lookup_sheet_overrides_both_lookup_tables(spark, tmp_path):
    save_inputs(
        tmp_path, [line("1", str(DAY), 8), line("1", str(DAY), 4, "STD/ILL")], []
    )
    inputs = Inputs(spark, save_files(tmp_path, {"lookup_sheet.csv": TIME_CODES_CSV}))
    assert set(row_multiset(inputs.hour_bins, "bin_key")) == {("1",), ("06",)}
    actuals = derived.daily_actuals(inputs)
    assert set(row_multiset(actuals, schemas.BIN, "actual_hours")) == {
        ("Regular Hours", 8),
        ("Vacation", 4),
    }


def test_lookup_change_impact_compares_latest_nonempty_sheet_to_current_lookups(
    spark, tmp_path
):
    hours_and_codes = [
        (8, "STD/DUTY"),
        (4.5, "STD/ILL"),
        (None, "STD/ILL"),
        (None, "X15/DUTY"),
    ]
    lines = [line("1", str(DAY), hours, code) for hours, code in hours_and_codes]
    save_inputs(
        tmp_path, [*lines, line("1", str(DAY), 9, "STD/ILL", job="ANALYST")], []
    )
    sheets = {
        "old.csv": "Key\n1\n",
        "a.csv": TIME_CODES_CSV,
        "b.csv": "Key\n2\n",
        "newest.csv": "Key\n",
    }
    save_files(tmp_path / "planning_files/codes", sheets)
    for name, mtime in zip(sheets, (1, 2, 2, 3)):
        os.utime(tmp_path / "planning_files/codes" / name, (mtime, mtime))

    entries = audits.lookup_sheet_entries(spark, str(tmp_path)).filter(
        "file_path = 'codes/a.csv'"
    )
    assert sorted(
        row_multiset(
            entries, "lookup", "record_no", "as_code_key", "bin_key"
        ).elements()
    ) == [
        ("hour_bins", 1, None, "1"),
        ("hour_bins", 3, None, "06"),
        ("time_codes", 1, "1", None),
        ("time_codes", 2, "06", None),
        ("time_codes", 4, "6", None),
    ]
    assert sorted(audits.lookup_change_impact(spark, str(tmp_path)).collect()) == [
        ("2025-01", "AAA", "STD", "ILL", "Sick Leave", "Unworked Hours", 2, 0, 4.5, 0),
        ("2025-01", "AAA", "STD", "ILL", "Vacation", "Unworked Hours", 0, 2, 0, 4.5),
        ("2025-01", "AAA", "X15", "DUTY", "Overtime 1.5", "Worked Hours", 1, 0, 0, 0),
    ]
