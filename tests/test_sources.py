"""Tests for reading inputs from directories, CSV files and the warehouse, and for writing CSV output."""

import gzip
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from shiftledger import rules, schemas
from shiftledger.errors import InputError, WarehouseError
from shiftledger.operators.budget import daily_budget
from shiftledger.plans import derived
from shiftledger.sinks.csv_files import (
    read_csv,
    read_snapshots,
    write_csv,
    write_snapshot,
)
from shiftledger.sources.dropped_csv import read_records
from shiftledger.sources.headed_csv import read_headed_csv
from shiftledger.sources.inputs import Inputs
from shiftledger.sources.share import EXPORT, Share, ShareLayout
from shiftledger.sources.tables import (
    read_catalog,
    read_csv_archive,
    read_table,
    read_csv_with_inferred_schema,
)
from shiftledger.sources.warehouse import (
    Warehouse,
    fetch_crew_records,
    build_partition_predicates,
)
from tests.building import row_multiset, make_file_table, line, save, save_files, table

SHARE_FILES = {
    "drops/côte nord/a/b/c/_hours_20250105.csv": "Employee ID\n1\n",
    "drops/100% [new]/empty.csv": "",
    "drops/EOM Archive/old.csv": "Employee ID\n2\n",
    "month_end/final/~$lock.xlsx": "x",
    "top.txt": "xyz",
}


def test_share_directory_matches_equivalent_file_table(spark, tmp_path):
    folder_share = Share.in_folder(spark, save_files(tmp_path, SHARE_FILES))
    table_share = Share(make_file_table(spark, SHARE_FILES))
    assert row_multiset(folder_share.manifest()) == row_multiset(table_share.manifest())
    assert row_multiset(
        read_records(folder_share.contents(EXPORT)), "employee_id"
    ) == Counter([("1",)])


def test_export_patterns_and_exclusions_are_configurable(spark):
    layout = ShareLayout(
        export_paths=["*.csv", "*.txt"],
        excluded_exports=["*nord*", "*% [new]*", "top_txt"],
    )
    exports_df = (
        Share(make_file_table(spark, SHARE_FILES), layout)
        .manifest()
        .filter("kind = 'export'")
    )
    assert set(row_multiset(exports_df, "file_name")) == {("old.csv",), ("top.txt",)}


def test_csv_columns_resolve_by_header_name_across_file_splits(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "512",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    contents = {
        "a+b [1] é.csv": "﻿Id,Note\r\n" + "1, plain \r\n" * 200,
        "deep/swapped.csv": "note,ID,Extra\n" + '"two\nlines, ""quoted""",2,x\n' * 50,
        "_hidden.csv": "id\n3\n",
        "dotted.csv": "i.d,`id`,,File Path\na,4,b,c\n",
        "repeated.csv": "ID,id,,\n5,a,b,c\n",
        "empty.csv": "",
        "other.txt": "id\n4\n",
    }
    df = read_headed_csv(
        spark, save_files(tmp_path / "my files", contents), single_line=["*/a+b*"]
    )
    assert df.filter("id = '1'").select(F.spark_partition_id()).distinct().count() > 1
    assert row_multiset(df, "file_path", "id", "note", "extra") == {
        ("my files/a+b [1] é.csv", "1", "plain", None): 200,
        ("my files/deep/swapped.csv", "2", 'two\nlines, "quoted"', "x"): 50,
        ("my files/_hidden.csv", "3", None, None): 1,
        ("my files/dotted.csv", "4", None, None): 1,
        ("my files/repeated.csv", "5", None, None): 1,
    }


def test_reads_long_multiline_header(spark, tmp_path):
    header = "\ufeff" + "\r\n" * 3_000 + '"Note' + "\n" * 9_000 + '",Id\n'
    df = read_headed_csv(spark, save_files(tmp_path, {"_long.csv": header + "x,1\n"}))
    assert row_multiset(df, "note", "id") == Counter([("x", "1")])


def test_missing_key_column_error_identifies_export_file(spark, tmp_path):
    contents = {
        "a_20250105.csv": "Employee ID,Work Summary Work Date\n",
        "b_20250106.csv": "Employee ID\n1\n",
    }
    with pytest.raises(
        InputError, match="b_20250106.csv lacks .*work_summary_work_date"
    ):
        read_csv_archive(spark, save_files(tmp_path, contents))


def test_line_ids_follow_file_date_and_row_order_regardless_of_file_size(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "512",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    ids_by_file = {
        "z_20250105.csv": range(3),
        "a_20250106.csv": range(3, 300),
        "b_20250106.csv": range(300, 340),
    }
    header = "Employee ID,Work Summary Work Date\n"
    save_files(
        tmp_path,
        {
            name: header + "".join(f"{employee_id},x\n" for employee_id in ids)
            for name, ids in ids_by_file.items()
        },
    )
    lines = (
        read_csv_archive(spark, str(tmp_path), single_line=["*"])
        .orderBy("line_id")
        .collect()
    )
    assert [int(row.employee_id) for row in lines] == list(range(340)) and len(
        {row.line_id for row in lines}
    ) == 340


def test_errors_identify_missing_columns_and_missing_or_unknown_inputs(spark, tmp_path):
    save(tmp_path, "stations", [], schemas.HOUR_BINS_SCHEMA)
    with pytest.raises(
        InputError,
        match="stations.parquet lacks the column.s. dept_name, station, workgroup",
    ):
        Inputs(spark, str(tmp_path)).stations.count()
    with pytest.raises(InputError, match="no input at .*timecard_history"):
        Inputs(spark, str(tmp_path)).history.count()
    with pytest.raises(InputError, match="unknown input.s. station;"):
        Inputs(spark, str(tmp_path), {"station": "elsewhere"})


def test_reads_new_forecast_year_from_csv_directory(spark, tmp_path):
    sheets = {
        "2028 forecast.csv": 'Station,Department,Category,28-Feb,28-Mar\nAAA,Ramp,Total Hours,"2,900",16.0\n',
        "forecast_OT.csv": "Station,Job Desc,Job Key,Feb 2028\nAAA,Ramp Agent,K1,58\n",
    }
    folder = save_files(tmp_path / "forecasts", sheets)
    assert list(read_catalog(spark, folder)) == ["x2028_forecast", "forecast_ot"]
    assert set(
        row_multiset(derived.build_forecast_rates(Inputs(spark, str(tmp_path))))
    ) == {
        ("AAA", "RAMP", "2028-02", "Regular Hours", 100),
        ("AAA", "RAMP", "2028-03", "Regular Hours", None),
        ("AAA", "RAMP", "2028-02", "Total Overtime", 2),
    }


def test_csv_output_has_expected_format_and_is_readable_as_input(spark, tmp_path):
    lines = [
        line(" 1 ", "2024-03-10", -7.5, job='LEAD, "A"', start="2024-03-10 02:30:15.9")
    ]
    for _ in range(2):
        write_csv(
            table(spark, lines, schemas.TIMECARD_HISTORY_SCHEMA).coalesce(1),
            str(tmp_path / "history"),
        )
    (part_file,) = (tmp_path / "history").glob("part-*.csv")
    assert part_file.read_text().splitlines() == [
        ",".join(schemas.TIMECARD_HISTORY_SCHEMA.names),
        '1,2024-03-10,2024-03,NA,NA,2024-03-10T02:30:15,NA,-7.500000,STD,DUTY,100,"LEAD, ""A""",NA',
    ]
    history_df = read_table(
        spark, str(tmp_path / "history"), schemas.TIMECARD_HISTORY_SCHEMA
    )
    assert history_df.schema == schemas.TIMECARD_HISTORY_SCHEMA
    expected = (datetime(2024, 3, 10, 2, 30, 15), Decimal("-7.5"), 'LEAD, "A"', None)
    assert row_multiset(
        history_df, schemas.LINE_START, schemas.HOURS, "job_desc", "project_code"
    ) == Counter([expected])


@pytest.mark.parametrize("line_breaks", ["", "\r", "\n\r"])
def test_csv_round_trips_special_characters(spark, tmp_path, line_breaks):
    # Synthetic strings chosen to exercise CSV edge cases.
    tokens, rng = [
        *'a"",\\# \t\x00\x1f\x85\xa0\ufeff\U0001f6eb' + line_breaks,
        "NA",
    ], random.Random(0)
    rows = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(3)]
        for _ in range(3_000)
    ]
    source_df = table(spark, rows, "a string, b string, c string")
    write_csv(source_df, str(tmp_path))
    trimmed_rows = [[text.strip(" \t") for text in row] for row in rows]
    expected = Counter(
        tuple(None if text in ("", "NA") else text for text in row)
        for row in trimmed_rows
    )
    assert row_multiset(read_csv(spark, str(tmp_path), source_df.schema)) == expected


def test_csv_round_trips_extreme_dates_and_numbers(spark, tmp_path):
    rows = [
        (date.min, datetime.min, Decimal("0.000001"), 5e-324),
        (date(1582, 10, 10), datetime(1969, 12, 31, 23, 59, 59), Decimal(0), -0.0),
        (
            date.max,
            datetime(9999, 12, 31, 23, 59, 59),
            Decimal("-999999999999.999999"),
            float("-inf"),
        ),
    ]
    source_df = table(
        spark, rows, "day date, time timestamp_ntz, hours decimal(18,6), code double"
    )
    write_csv(source_df, str(tmp_path))
    assert (
        read_csv(spark, str(tmp_path), source_df.schema).sort("day").toArrow()
        == source_df.toArrow()
    )


def test_reads_manually_maintained_csvs_with_source_headers(spark, tmp_path):
    leg_key_header = ",".join(name.upper() for name in schemas.LEG_KEY)
    contents = {
        "hour_bins.csv": "Key,AS Categories,broad_cat\n1,Regular Hours,Worked Hours\n",
        "stations.csv": 'Dept Name,Station,Workgroup\n1e+05,A,\n"1,240",B,\n510.0,C,\n510.5,D,\n"1,2",E,\n',
        "flight_history.csv": f"{leg_key_header},POSITION\n7,2025-01-05,A,B,1,,0630,,,CA\n",
        "labor_budget.csv": f"Station,Department,Month,Days in Month,FT Heads,{','.join(rules.BUDGET_BINS)}\n"
        'A,GS,1/1/2025,31,4,"3,100",31,62,93\n',
    }
    inputs = Inputs(spark, save_files(tmp_path, contents))
    assert row_multiset(inputs.hour_bins) == Counter(
        [("1", "Regular Hours", "Worked Hours")]
    )
    expected_depts = {"A": 100_000, "B": 1_240, "C": 510, "D": None, "E": None}
    assert (
        dict(inputs.stations.select("station", "dept_name").collect()) == expected_depts
    )
    assert row_multiset(derived.build_departures(inputs)) == Counter(
        [(date(2025, 1, 5), "A", 1)]
    )
    assert row_multiset(daily_budget(inputs.budget), "forecast_hours") == Counter(
        [(100,), (1,), (2,), (3,)]
    )


def test_schema_inference_uses_all_rows(spark, tmp_path):
    columns = {
        "flag": (["TRUE", "false"], "boolean", False),
        "count": (["7", '"1,240"'], "bigint", 1240),
        "huge": (["7", "1" + "0" * 20], "double", 1e20),
        "hours": (["7", "-7.5"], "double", -7.5),
        "day": (["2025-01-05", "2024-02-29"], "date", date(2024, 2, 29)),
        "time": (
            ["2025-01-05", "2024-03-10T02:30:00"],
            "timestamp_ntz",
            datetime(2024, 3, 10, 2, 30),
        ),
        "code": (["1200", "0630"], "string", "0630"),
        "no_day": (["2025-01-05", "2025-02-30"], "string", "2025-02-30"),
        "blank": (["", "NA"], "string", None),
    }
    repeated_row, last_row = (
        ",".join(values[index] for values, _, _ in columns.values()) for index in (0, 1)
    )
    save_files(
        tmp_path,
        {
            "mixed.csv": "\n".join(
                [",".join(columns), *[repeated_row] * 2_000, last_row]
            )
        },
    )
    inferred_df = read_csv_with_inferred_schema(spark, str(tmp_path / "mixed.csv"))
    assert inferred_df.dtypes == [
        (name, dtype) for name, (_, dtype, _) in columns.items()
    ]
    assert row_multiset(inferred_df.filter("NOT flag")) == Counter(
        [tuple(value for _, _, value in columns.values())]
    )


def test_snapshot_overwrites_only_its_date_partition(spark, tmp_path):
    for day, hours in [(14, 1), (15, 2), (15, 3)]:
        df = table(spark, [[hours]], "hours int")
        write_snapshot(df, str(tmp_path), date(2025, 2, day))
    assert row_multiset(read_snapshots(spark, str(tmp_path), df.schema)) == Counter(
        [(1, "20250214"), (3, "20250215")]
    )


def test_reads_mixed_uncompressed_and_gzipped_snapshots(spark, tmp_path):
    df = table(spark, [[1]], "hours int")
    for run_stamp in ("20250214", "20250215"):
        write_csv(df, str(tmp_path / f"run_stamp={run_stamp}"))
    write_snapshot(table(spark, [[2]], "hours int"), str(tmp_path), date(2025, 2, 15))
    assert row_multiset(read_snapshots(spark, str(tmp_path), df.schema)) == Counter(
        [(1, "20250214"), (2, "20250215")]
    )


def test_ignores_gzipped_backup_in_input_directory(spark, tmp_path):
    folder = save_files(
        tmp_path,
        {"hours.csv": "hours\n1\n", "hours.csv.gz": gzip.compress(b"hours\n1\n")},
    )
    assert row_multiset(read_headed_csv(spark, folder), "hours") == Counter([("1",)])


def test_partition_predicates_cover_each_row_once_and_split_skewed_date():
    connection = duckdb.connect()
    connection.execute("""CREATE TABLE flights AS
        SELECT DATE '2024-01-01' + if(n < 1000, 40, n % 90)::INTEGER AS flight_date, nullif(n - 500, 7) AS crew_id
        FROM range(3000) numbers (n)""")
    daily_counts = connection.sql(
        "SELECT flight_date, count(*) FROM flights GROUP BY ALL"
    ).fetchall()
    predicates = [
        text.replace("{d ", "DATE ").replace("}", "")
        for text in build_partition_predicates(daily_counts, 200, "crew_id")
    ]
    connection.execute(
        "INSERT INTO flights VALUES ('2020-01-01', 1), ('2030-01-01', NULL)"
    )
    partitions = [
        connection.sql(f"SELECT rowid FROM flights WHERE {predicate}").fetchall()
        for predicate in predicates
    ]
    assert sorted(row_id for rows in partitions for (row_id,) in rows) == list(
        range(3002)
    )
    assert max(map(len, partitions)) <= 220


def test_warehouse_errors_are_descriptive_and_omit_password(spark):
    # The JDBC URL and password are dummy test values.
    warehouse = Warehouse(
        "jdbc:nowhere:flights", "crew", "flight_history", {"password": "not-a-secret"}
    )
    with pytest.raises(
        WarehouseError, match="cannot read crew.flight_history"
    ) as exc_info:
        fetch_crew_records(spark, warehouse)
    assert "not-a-secret" not in f"{exc_info.value} {warehouse}"
    with pytest.raises(InputError, match="not a plain SQL name"):
        Warehouse("jdbc:nowhere:flights", "crew", "flights; --")
