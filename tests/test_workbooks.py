"""Tests for reading and writing Excel workbooks."""

import html
import io
import re
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from xml.etree import ElementTree
from zipfile import ZipFile, is_zipfile

from shiftledger.plans.loading import backfill_history
from shiftledger.queries import files
from shiftledger.queries.sql import build_standalone_sql
from shiftledger.schemas import EXPORT_FIELDS
from shiftledger.sinks.workbooks import export_workbooks
from shiftledger.sources.inputs import Inputs
from shiftledger.sources.intake import check_intake
from shiftledger.sources.share import WORKBOOK, Share, ShareLayout
from shiftledger.sources.workbooks import (
    decode_workbooks,
    get_unreadable_workbooks,
    extract_cells,
    extract_records,
)
from shiftledger.sources.xlsx import read_sheets
from tests.building import (
    row_multiset,
    make_file_table,
    save_files,
    make_sheet_xml,
    table,
    make_workbook,
)
from tests.comparing import assert_matches_sql


def extract_cells_from_xml(content):
    """Yield the first sheet's cells, parsed from the raw XML with regular expressions."""
    parts = {
        name: ZipFile(io.BytesIO(content)).read(name).decode()
        for name in ZipFile(io.BytesIO(content)).namelist()
    }
    rel_id = re.search('r:id="(.*?)"', parts["xl/workbook.xml"])[1]
    target = re.search(
        f'Id="{rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        "(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    for col_letter, row_no, attrs, body in re.findall(
        r'(?s)<c r="([A-Z])(\d+)"([^>]*)>(.*?)</c>', parts[f"xl/{target}"]
    ):
        value = html.unescape(
            re.sub(
                "<.*?>",
                "",
                shared_strings[int(body[3:-4])] if 't="s"' in attrs else body,
            )
        )
        position = (int(row_no), ord(col_letter) - 64)
        if "t=" not in attrs:
            yield *position, "number", None, float(value)
        elif 't="b"' in attrs:
            yield *position, "boolean", ["FALSE", "TRUE"][int(value)], None
        elif value:
            yield *position, "error" if 't="e"' in attrs else "text", value, None


def test_workbook_cells_and_backfill_rows_match_raw_xml(spark, small_tables):
    contents = Inputs(spark, small_tables).share.contents(WORKBOOK).collect()
    readable_files = [
        (path, content) for path, content in contents if is_zipfile(io.BytesIO(content))
    ]
    expected_cells = [
        (path, *cell)
        for path, content in readable_files
        for cell in extract_cells_from_xml(content)
    ]
    assert row_multiset(files.workbook_cells(spark, small_tables)) == Counter(
        expected_cells
    )

    rows = sorted({cell[:2] for cell in expected_cells})
    data_rows = [row for prev_row, row in zip(rows, rows[1:]) if prev_row[0] == row[0]]
    assert row_multiset(
        files.backfill_history(spark, small_tables), "file_path", "row_no"
    ) == Counter(data_rows)


def test_workbook_lines_match_backfill_numeric_columns_and_keep_dates_as_strings(
    spark, tiny_tables
):
    lines = files.workbook_lines(spark, tiny_tables)
    numeric_cols = ["work_detail_hours", "dept", "project_code"]
    history = files.backfill_history(spark, tiny_tables)
    assert row_multiset(lines, "file_path", "row_no", *numeric_cols) == row_multiset(
        history, "file_path", "row_no", *numeric_cols
    )
    assert [name for name, dtype in lines.dtypes if dtype != "string"] == [
        "row_no",
        *numeric_cols,
    ]


def test_extracts_all_cell_types_from_first_sheet(spark):
    shared_strings = '<si><r><t xml:space="preserve"> a </t></r><r><t>b_x000D_</t></r><rPh><t>guide</t></rPh></si><si><t/></si>'
    first_sheet = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="b"><v>1</v></c>'
        '<c r="AA2"><v>1E-3</v></c></row>'
        '<row r="3"><c r="A3" s="1"/></row>'
        '<row><c t="e"><v>#N/A</v></c><c t="str"><f>A1</f><v>sum</v></c><c s="1"><v>45662</v></c></row>'
    )
    blocks = decode_workbooks(
        make_file_table(
            spark,
            {
                "a": make_workbook(
                    first_sheet, make_sheet_xml(["second tab"]), shared=shared_strings
                )
            },
        )
    )
    assert sorted(row_multiset(extract_cells(blocks).drop("file_path"))) == [
        (2, 2, "text", " a b\r", None),
        (2, 4, "boolean", "TRUE", None),
        (2, 27, "number", None, 0.001),
        (4, 1, "error", "#N/A", None),
        (4, 2, "text", "sum", None),
        (4, 3, "number", None, 45662.0),
    ]


def test_large_sheet_is_read_completely_or_rejected(spark):
    sheet_xml = make_sheet_xml(["n"], *([i] for i in range(12_000)))
    # The second and third files are intentionally corrupt.
    contents = {
        "whole": make_workbook(sheet_xml),
        "broken at the end": make_workbook(sheet_xml + "<row>"),
        "cut": make_workbook(sheet_xml)[:-30],
    }
    blocks = decode_workbooks(make_file_table(spark, contents))
    assert row_multiset(extract_records(blocks, ["n"])) == Counter(
        ("whole", i + 2, str(i)) for i in range(12_000)
    )
    assert set(row_multiset(get_unreadable_workbooks(blocks), "file_path")) == {
        ("broken at the end",),
        ("cut",),
    }


def test_corrupt_second_sheet_makes_workbook_unreadable(spark):
    content = bytearray(
        make_workbook(
            make_sheet_xml(["n"], [1]), make_sheet_xml(*([i] for i in range(500)))
        )
    )
    second_sheet = ZipFile(io.BytesIO(content)).getinfo("xl/worksheets/sheet1.xml")
    # Intentionally corrupt the second sheet by flipping one byte.
    content[second_sheet.header_offset + second_sheet.compress_size // 2] ^= 0xFF
    blocks = decode_workbooks(make_file_table(spark, {"damaged": bytes(content)}))
    assert (
        extract_cells(blocks).isEmpty()
        and get_unreadable_workbooks(blocks).count() == 1
    )


def test_backfill_maps_columns_by_name_skips_bad_files_and_is_idempotent(
    spark, tmp_path
):
    header = ["Dept", "Employee ID", "Work Detail Hours", 1, "Work Summary Work Date"]
    rows = [
        [510.0, 1e21, 7.5, "stray", "Jan  5 2024 12:00AM"],
        [None],
        [510.5, "#N/A", "7.5", None, 45662],
    ]
    workbook = make_workbook(make_sheet_xml([], header, *rows))
    share_files = {
        "2024/jan é.xlsx": workbook,
        "2024/~$jan.xlsx": "lock",
        "2024/cut.xlsx": workbook[:99],
        "2024/drafts/x.xlsx": workbook,
    }
    locations = {"share_files": save_files(tmp_path / "share", share_files)}
    inputs = Inputs(
        spark, str(tmp_path / "in"), locations, share_layout=ShareLayout(["2024"])
    )
    for _ in range(2):
        history = backfill_history(inputs, str(tmp_path / "out"))
    expected = [
        (3, "1" + "0" * 21, "2024-01", Decimal("7.5"), 510, None),
        (5, None, None, Decimal("7.5"), None, None),
    ]
    columns = [
        "row_no",
        "employee_id",
        "year_month",
        "work_detail_hours",
        "dept",
        "job_desc",
    ]
    assert row_multiset(history, *columns) == Counter(expected)
    assert (tmp_path / "out/backfilled_history/year_month=2024-01").is_dir()
    backfilled_inputs = Inputs(
        spark,
        str(tmp_path / "in"),
        {"timecard_history": str(tmp_path / "out/backfilled_history")},
    )
    assert row_multiset(backfilled_inputs.history) == row_multiset(
        history.drop("file_path", "row_no")
    )
    assert (
        spark.read.parquet(str(tmp_path / "out/unreadable_workbooks")).first().file_path
        == "2024/cut.xlsx"
    )


def test_intake_check_assigns_first_matching_status(spark):
    all_columns = ",".join(sorted(EXPORT_FIELDS))
    contents = {
        "month_end/final/ok.xlsx": make_workbook(
            make_sheet_xml([*EXPORT_FIELDS, 1, "Approved"], ["a"], [], ["b"])
        ),
        "month_end/final/blank.xlsx": make_workbook(""),
        "month_end/final/cut.xlsx": b"PK",
        "drops/short.csv": ",".join(EXPORT_FIELDS[1:]) + "\n\n1\n",
        "drops/header.csv": all_columns,
        "drops/empty.csv": "",
        "drops/read me.txt": "",
    }
    results = check_intake(Share(make_file_table(spark, contents))).collect()
    assert {row[0].rpartition("/")[2]: row[1:] for row in results} == {
        "ok.xlsx": ("workbook", "ok", 2, "", "approved,x1"),
        "blank.xlsx": ("workbook", "empty", 0, all_columns, ""),
        "cut.xlsx": ("workbook", "unreadable", None, None, None),
        "short.csv": ("export", "missing_columns", 1, "employee_id", ""),
        "header.csv": ("export", "empty", 0, "", ""),
        "empty.csv": ("export", "empty", 0, all_columns, ""),
    }


def read_sheet_cells(path):
    return [[cells for _, _, cells in rows] for rows in read_sheets(path.read_bytes())]


def test_export_round_trip_preserves_values_and_types(spark, tmp_path):
    text = " <a & b> _x0041_ \x07\r\n夜 "
    row = (
        "AAA",
        text,
        date(2025, 1, 5),
        datetime(2025, 1, 5, 18),
        None,
        float("nan"),
        Decimal("-7.5"),
        True,
    )
    schema = "station string, note string, day date, at timestamp_ntz, "
    schema += "actual_hours long, x double, h decimal(9,2), ok boolean"
    exported_file = export_workbooks(
        table(spark, [row], schema), str(tmp_path), "report"
    ).first()
    assert read_sheet_cells(tmp_path / exported_file.file_name) == [
        [
            ["station", "note", "day", "at", "Actual Hours", "x", "h", "ok"],
            ["AAA", text, "45662", "45662.75", None, None, "-7.5", "TRUE"],
        ]
    ]
    with ZipFile(tmp_path / exported_file.file_name) as package:
        for part in package.namelist():
            ElementTree.fromstring(package.read(part))
        assert b'<c s="1"><v>45662</v></c>' in package.read("xl/worksheets/sheet1.xml")


def test_export_splits_sheets_at_row_limit_and_avoids_file_name_collisions(
    spark, tmp_path
):
    stations = [None, "", "none", "aaa", "AAA", "a/a", "a a", "../a"]
    df = table(
        spark,
        [(station, n) for station in stations for n in (3, 1, 4, 2)],
        "station string, no int",
    )
    exported_files = export_workbooks(
        df, str(tmp_path), "report", rows_per_sheet=2
    ).collect()
    assert {(row.station, row.data_rows) for row in exported_files} == {
        (station, 4) for station in stations
    }
    assert len({path.name.lower() for path in tmp_path.iterdir()}) == len(stations)
    for row in exported_files:
        values_by_sheet = [
            [cells[1] for cells in sheet]
            for sheet in read_sheet_cells(tmp_path / row.file_name)
        ]
        assert values_by_sheet == [["no", "1", "2"], ["no", "3", "4"]]


def test_export_replaces_previous_export_and_preserves_unrelated_files(spark, tmp_path):
    save_files(tmp_path, {"report-notes.xlsx": "someone else's"})
    schema = "station string, hours int"
    first_export = export_workbooks(
        table(spark, [("AAA", 1), ("BBB", 2)], schema), str(tmp_path), "report"
    )
    file_names = {row.station: row.file_name for row in first_export.collect()}
    save_files(tmp_path, {".writing-0abc/draft": "what a killed run left"})
    export_workbooks(table(spark, [("AAA", 3)], schema), str(tmp_path), "report")
    assert read_sheet_cells(tmp_path / file_names["AAA"]) == [
        [["station", "hours"], ["AAA", "3"]]
    ]
    assert {path.name for path in tmp_path.iterdir()} == {
        file_names["AAA"],
        "report-notes.xlsx",
    }
    superseded_dir = tmp_path.with_name(f"{tmp_path.name}_superseded")
    assert {path.name for path in superseded_dir.glob("*/*")} == {
        file_names["BBB"],
        ".writing-0abc",
    }
    assert (tmp_path / "report-notes.xlsx").read_text() == "someone else's"


def test_exported_workbook_totals_match_daily_actuals(spark, rough_tables):
    totals = files.exported_workbook_totals(spark, rough_tables)
    assert_matches_sql(
        totals.drop("file_name"), build_standalone_sql("station_totals"), rough_tables
    )
