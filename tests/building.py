"""Builders for small test tables and files. All employees, stations and hours are synthetic."""

from __future__ import annotations

import io
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftledger import schemas
from shiftledger.operators.classification import Lookups

BINS = [
    ("1", "Regular Hours", "Worked Hours"),
    ("2", "Overtime 1.5", "Worked Hours"),
    ("3", "Overtime 2.0", "Worked Hours"),
    ("4", "Holiday Worked", "Worked Hours"),
    ("5", "Sick Leave", "Unworked Hours"),
    ("6", "Vacation", "Unworked Hours"),
    ("7", "Holiday Not Worked", "Unworked Hours"),
    ("8", "All Other", "Unworked Hours"),
    ("9", "Trainers", "Training Hours"),
    ("10", "Schedulers", "Training Hours"),
    ("11", "Coaches", "Training Hours"),
    ("12", "Training", "Training Hours"),
    ("13", "Total Overtime", "Worked Hours"),
]
CODES = [
    ("STD", "DUTY", "1"),
    ("X15", "DUTY", "2"),
    ("X20", "DUTY", "3"),
    ("STD", "ILL", "5"),
    ("STD", "LEAVE", "6"),
    ("ADDON", "MENTOR", "none"),
]
STATIONS = [(100, "AAA", "Apron"), (200, "BBB", "Cabin Care")]

Rows = Iterable[Sequence[object] | Mapping[str, object]]


def make_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(spark: SparkSession, rows: Rows, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def lookups(spark: SparkSession) -> Lookups:
    return Lookups(
        table(spark, CODES, schemas.TIME_CODES_SCHEMA),
        table(spark, BINS, schemas.HOUR_BINS_SCHEMA),
        table(spark, STATIONS, schemas.STATIONS_SCHEMA),
    )


def line(
    employee,
    day,
    hours,
    code="STD/DUTY",
    dept=100,
    job="RAMP AGENT",
    start=None,
    end=None,
) -> dict:
    """Build a timecard history row."""
    return {
        "employee_id": employee,
        schemas.WORK_DATE: day and date.fromisoformat(day),
        "year_month": day and day[:7],
        schemas.HOURS: None if hours is None else Decimal(str(hours)),
        schemas.LINE_START: start and datetime.fromisoformat(start),
        schemas.LINE_END: end and datetime.fromisoformat(end),
        **dict(zip(schemas.TIME_CODE_KEY, code.split("/"))),
        "dept": dept,
        "job_desc": job,
    }


def make_export_rows(files: Mapping[str, Sequence[dict]]) -> list[dict]:
    """Convert history rows to raw export rows. ``files`` is keyed by the date stamp in each file name."""
    raw_rows = [
        row
        | {
            "file_path": f"archive/hours_{date_stamp}.csv",
            schemas.WORK_DATE: row[schemas.WORK_DATE]
            and f"{row[schemas.WORK_DATE]:%b %e %Y} 12:00AM",
            schemas.HOURS: (
                "NA" if row[schemas.HOURS] is None else str(row[schemas.HOURS])
            ),
        }
        for date_stamp, rows in files.items()
        for row in rows
    ]
    return [row | {"line_id": line_id} for line_id, row in enumerate(raw_rows)]


def save(folder: Path, name: str, rows: Rows, schema: StructType) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), folder / f"{name}.parquet")


def save_inputs(folder: Path, history: Rows, exports: Rows) -> str:
    save(folder, "timecard_history", history, schemas.TIMECARD_HISTORY_SCHEMA)
    save(folder, "timecard_exports", exports, schemas.TIMECARD_EXPORTS_SCHEMA)
    save(folder, "time_codes", CODES, schemas.TIME_CODES_SCHEMA)
    save(folder, "hour_bins", BINS, schemas.HOUR_BINS_SCHEMA)
    save(folder, "stations", STATIONS, schemas.STATIONS_SCHEMA)
    return str(folder)


def save_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


def make_file_table(spark: SparkSession, files: Mapping[str, str | bytes]) -> DataFrame:
    rows = [
        (path, content.encode() if isinstance(content, str) else content)
        for path, content in files.items()
    ]
    return table(spark, rows, "file_path string, file_bytes binary")


def make_workbook(*sheets: str, shared: str = "", settings: str = "") -> bytes:
    """Build an XLSX file from each sheet's row XML. Sheet files are numbered in reverse tab order."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

    def make_rels_xml(targets: Mapping[str, str]) -> str:
        elements = [
            f'<Relationship Id="{target}" Type="{rels_ns}/{rel_type}" Target="{target}"/>'
            for target, rel_type in targets.items()
        ]
        return f"<Relationships>{''.join(elements)}</Relationships>"

    sheet_paths = [
        f"worksheets/sheet{len(sheets) - index}.xml" for index in range(len(sheets))
    ]
    sheets_xml = "".join(f'<sheet r:id="{path}"/>' for path in sheet_paths)
    parts = {
        "_rels/.rels": make_rels_xml({"xl/workbook.xml": "officeDocument"}),
        "xl/_rels/workbook.xml.rels": make_rels_xml(
            dict.fromkeys(sheet_paths, "worksheet") | {"/xl/texts.xml": "sharedStrings"}
        ),
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}">{settings}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/texts.xml": f"<sst {main_xmlns}>{shared}</sst>",
    }
    for path, rows_xml in zip(sheet_paths, sheets):
        parts[f"xl/{path}"] = (
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as package:
        for path, xml in parts.items():
            package.writestr(path, xml)
    return buffer.getvalue()


def make_sheet_xml(*rows: Sequence[str | float | None]) -> str:
    """Build the XML for rows of text, numeric and empty cells. Text starting with ``#`` becomes an error cell."""

    def make_cell_xml(value: str | float | None) -> str:
        if not isinstance(value, str):
            return "<c/>" if value is None else f"<c><v>{value}</v></c>"
        return (
            f'<c t="e"><v>{value}</v></c>'
            if value[:1] == "#"
            else f'<c t="inlineStr"><is><t>{value}</t></is></c>'
        )

    return "".join(f"<row>{''.join(map(make_cell_xml, row))}</row>" for row in rows)
