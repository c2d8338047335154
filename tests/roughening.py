"""Write empty or fuzzed copies of the input tables. Fuzzing adds nulls, duplicate rows, key skew and edge-case values."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TABLES = (
    "timecard_history",
    "timecard_exports",
    "share_files",
    "time_codes",
    "hour_bins",
    "stations",
    "hours_forecast_2024",
    "hours_forecast_2025",
    "overtime_forecast_2024",
    "overtime_forecast_2025",
    "labor_budget",
    "flight_history",
)
_NON_NULL_COLUMNS = ("line_id", "file_path", "file_bytes", "modified_at")
_SKEWED_COLUMNS = ("employee_id", "work_summary_work_date", "dept", "flight_date")

# Synthetic edge-case values. The start times cover a daylight-saving gap and overlap.
_EDGE_CASE_VALUES = {
    "employee_id": [
        "",
        " 7 ",
        "NA",
        'a"b,c',
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "\U0001f6eb",
        "～",
    ],
    "job_desc": ["RAMP <&> _x0041_", "CLEANER\tnights "],
    "project_code": [float("nan"), float("inf"), -0.0, 1e-7],
    "total_hours_bud": [float("nan"), float("inf"), -12.5],
    "sched_departure_time_raw": ["230", "2:30", "0000", "2359", "2360", "30", "06:3"],
}
_EDGE_CASE_START_TIMES = [
    datetime(2024, 3, 10, 2, 30, 20, 500),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 1, 31, 23, 59, 30),
]


def _fuzz_table(table: pa.Table, rng: random.Random) -> pa.Table:
    rows = table.to_pylist()
    hot_key_row = dict(rows[len(rows) // 2])
    for row in rows:
        if rng.random() < 0.1:
            row.update(
                {
                    column: hot_key_row[column]
                    for column in _SKEWED_COLUMNS
                    if column in row
                }
            )
        if (
            isinstance(row.get("work_detail_start_time"), datetime)
            and rng.random() < 0.02
        ):
            start = rng.choice(
                [
                    *_EDGE_CASE_START_TIMES,
                    row["work_detail_start_time"] + timedelta(seconds=30),
                ]
            )
            duration = rng.choice([0, 10, 3_600, 86_400, 86_401])
            row.update(
                work_detail_start_time=start,
                work_detail_end_time=start + timedelta(seconds=duration),
            )
        for column, values in _EDGE_CASE_VALUES.items():
            if isinstance(row.get(column), type(values[0])) and rng.random() < 0.01:
                row[column] = rng.choice(values)
        row.update(
            {
                column: None
                for column in row
                if column not in _NON_NULL_COLUMNS and rng.random() < 0.02
            }
        )
    if "file_path" not in table.column_names:
        rows += rng.sample(rows, len(rows) // 10)
    rng.shuffle(rows)
    return pa.Table.from_pylist(rows, table.schema)


def write_fuzzed_copy(source_dir: str, target_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    for name in TABLES:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        if name == "hour_bins":
            # Keep every original bin valid, and append one row per column with that column set to null.
            rows_with_nulls = [
                row | {column: None}
                for row, column in zip(table.to_pylist()[1:], table.column_names)
            ]
            table = pa.Table.from_pylist(
                table.to_pylist() + rows_with_nulls, table.schema
            )
        else:
            table = _fuzz_table(table, rng)
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)


def write_empty_copy(source_dir: str, target_dir: Path) -> str:
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{source_dir}/{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
