"""Tests for scalability on large clusters: efficient query plans, skew handling, and safe task retries."""

import contextlib
import io
import re
import subprocess
import sys
from collections import Counter
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from shiftledger import schemas
from shiftledger.errors import InputError
from shiftledger.operators.actuals import aggregate_classified_hours, daily_actuals
from shiftledger.operators.relational import join_lookup, null_safe_join
from shiftledger.operators.snapshots import (
    select_preferred_lines,
    select_preferred_files,
)
from shiftledger.periods import build_work_date_filter
from shiftledger.plans import derived
from shiftledger.queries import analyses, audits, exports, files, reports, steps
from shiftledger.queries.sql import build_standalone_sql
from shiftledger.sinks import workbooks
from shiftledger.sources.inputs import Inputs
from shiftledger.sources.tables import read_parquet_stream
from shiftledger.sources.xlsx import read_sheets
from shiftledger.storage.scratch import materialize, get_checkpoint_dir
from tests.building import row_multiset, table
from tests.comparing import assert_matches_sql

# Simulate a cluster where the lookup and preferred-file tables are too large to broadcast.
NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "11",
}
# Use Spark's built-in AQE skew join handling, with thresholds scaled down for small tables.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "40",
}


def get_query_plan(df, mode="simple"):
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        df.explain(mode)
    return plan.getvalue()


def largest_task_share(df):
    partition_counts = (
        df.groupBy(F.spark_partition_id()).agg(F.count("line_id")).collect()
    )
    return max(count for _, count in partition_counts) / sum(
        count for _, count in partition_counts
    )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (reports.classify_timecards, 0),
        (exports.clean_timecards, 0),
        (reports.hours_forecast_long, 0),
        (reports.daily_actuals, 2),
        (reports.total_overtime, 2),
        (reports.daily_forecast, 1),
        (reports.daily_budget, 2),
        (analyses.hourly_staffing, 2),
        (audits.overlapping_punches, 2),
        (files.dropped_records, 1),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_plan_has_expected_shuffle_count_and_no_python_udfs(
    spark, small_tables, query, shuffles
):
    plan = get_query_plan(query(spark, small_tables))
    assert len(re.findall(r"- Exchange ", plan)) == shuffles
    assert not re.search("Python|InArrow|InPandas", plan)


@pytest.mark.parametrize(
    "query", [steps.filled_cells, reports.calendar_report, analyses.staff_at_departure]
)
def test_grid_and_range_queries_avoid_cartesian_and_nested_loop_joins(
    spark, tiny_tables, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop", get_query_plan(query(spark, tiny_tables))
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_tables):
    plan = get_query_plan(reports.daily_actuals(spark, tiny_tables), "formatted")
    assert "employee_id" not in plan and schemas.LINE_START not in plan
    plan = get_query_plan(reports.daily_departures(spark, tiny_tables), "formatted")
    assert "GreaterThan(flight_date,2022-12-31), EqualTo(crew_position,CA)" in plan


def test_merge_pushes_down_export_file_and_work_date_filters(spark, tiny_tables):
    plan = get_query_plan(exports.ignored_corrections(spark, tiny_tables), "formatted")
    assert "In(file_path, [" in plan and f"In({schemas.WORK_DATE}," in plan


def test_work_date_filter_matches_sparse_dates_exactly(spark):
    def make_dates_df(*values):
        return table(spark, [[value] for value in values], f"{schemas.WORK_DATE} date")

    sparse_df = make_dates_df(
        None, date.min, date.max, *(date(year, 6, 15) for year in range(1500, 2500))
    )
    assert (
        sparse_df.union(make_dates_df(date(2024, 6, 16)))
        .where(build_work_date_filter(sparse_df))
        .count()
        == 1_003
    )
    assert (
        sparse_df.where(
            build_work_date_filter(make_dates_df(date(1582, 6, 15), date(2025, 6, 15)))
        ).count()
        == 2
    )
    assert sparse_df.where(build_work_date_filter(make_dates_df())).isEmpty()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (reports.daily_report, "daily_report"),
        (exports.merge_snapshots, "merged_timecards"),
        (exports.lost_employee_days, "lost_employee_days"),
        (analyses.staff_at_departure, "staff_at_departure"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_match_sql_without_auto_broadcast_or_coalescing(
    spark, rough_tables, configure, query, statement
):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    assert_matches_sql(
        query(spark, rough_tables), build_standalone_sql(statement), rough_tables
    )


def test_merge_splits_skewed_employee_day_across_tasks(spark, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF | LOW_SKEW_THRESHOLD_CONF)
    lines_df = spark.range(120_000, numPartitions=8).selectExpr(
        "sha(string(id)) AS line_id",
        "if(id % 3 = 0, NULL, string(id)) AS employee_id",
        f"DATE '2025-01-05' AS {schemas.WORK_DATE}",
        "'hours_20250106.csv' AS file_path",
    )
    lines_df = materialize(lines_df, "lines")
    preferred_df = select_preferred_lines(lines_df, select_preferred_files(lines_df))
    assert preferred_df.count() == 120_000
    assert largest_task_share(preferred_df) < 0.1


def test_null_safe_join_splits_skewed_key_across_tasks(spark, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF | LOW_SKEW_THRESHOLD_CONF)
    df = spark.range(120_000, numPartitions=8)
    df = materialize(
        df.selectExpr("sha(string(id)) AS line_id", "if(id % 3 = 0, NULL, id) AS key"),
        "rows",
    )
    assert (
        largest_task_share(null_safe_join(df, df.groupBy("key").count(), ["key"])) < 0.1
    )


def test_classification_splits_skewed_cost_centre_across_tasks(
    spark, large_tables, configure
):
    configure(NO_BROADCAST_OR_COALESCE_CONF | LOW_SKEW_THRESHOLD_CONF)
    inputs = Inputs(spark, large_tables)
    skewed_dept = inputs.stations.agg(F.min("dept_name")).first()[0]
    lines_df = inputs.history.withColumn(
        "line_id", F.sha(F.monotonically_increasing_id().cast("string"))
    )
    lines_df = lines_df.withColumn(
        "dept",
        F.when(F.xxhash64("line_id") % 3 == 0, skewed_dept).otherwise(F.col("dept")),
    )
    assert (
        largest_task_share(
            derived.build_classified_lines(
                inputs, materialize(lines_df.repartition(8), "lines")
            )
        )
        < 0.1
    )


def test_streaming_lookup_join_splits_skewed_key_across_tasks(
    spark, configure, tmp_path
):
    configure(
        NO_BROADCAST_OR_COALESCE_CONF
        | {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false"}
    )
    df = spark.range(30_000).selectExpr(
        "id AS line_id", "if(id % 3 = 0, 0, id % 500) AS dept"
    )
    df.write.parquet(str(tmp_path / "landed"))
    stream_df = read_parquet_stream(spark, str(tmp_path / "landed"), df.schema)
    joined_df = join_lookup(stream_df, spark.range(500), {"dept": "id"}, ["line_id"])
    writer = joined_df.withColumn("task", F.spark_partition_id()).writeStream.trigger(
        availableNow=True
    )
    assert writer.start(
        str(tmp_path / "out"), checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination(120)
    partition_counts = row_multiset(spark.read.parquet(str(tmp_path / "out")), "task")
    assert partition_counts.total() == 30_000 and max(partition_counts.values()) < 3_000


def test_actuals_do_not_shuffle_job_titles_for_station_sort_merge_join(
    spark, tiny_tables
):
    inputs = Inputs(spark, tiny_tables)
    lookups = replace(inputs.lookups, stations=inputs.stations.hint("merge"))
    plan = get_query_plan(
        daily_actuals(aggregate_classified_hours(inputs.history, lookups)), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput.*", plan)
    assert (
        "SortMergeJoin" in plan
        and shuffle_inputs
        and not any("job_desc" in columns for columns in shuffle_inputs)
    )


def test_cleaning_scans_once_and_report_days_explode_after_shuffle(spark, tiny_tables):
    plan = get_query_plan(exports.clean_timecards(spark, tiny_tables))
    assert plan.count("FileScan") == 1 and "Join" not in plan
    plan = get_query_plan(steps.filled_cells(spark, tiny_tables))
    assert plan.count("- Exchange ") == 1 and plan.index(
        "Generate explode(days"
    ) < plan.index("- Exchange ")


def test_optimizer_does_not_underestimate_preferred_files_size(spark):
    path = "a long path that repeats on every row/hours_20250106.csv"
    lines_df = spark.range(50_000).selectExpr(
        "'1' AS employee_id",
        f"date_from_unix_date(int(id)) AS {schemas.WORK_DATE}",
        f"'{path}' AS file_path",
    )
    estimated_bytes = (
        select_preferred_files(lines_df)
        ._jdf.queryExecution()
        .optimizedPlan()
        .stats()
        .sizeInBytes()
    )
    assert estimated_bytes > 50_000 * len(path)


def test_file_table_is_repartitioned_for_decoding(spark, small_tables):
    assert "RoundRobinPartitioning" in get_query_plan(
        Inputs(spark, small_tables).share.all_workbooks()
    )


def test_workbook_task_retry_leaves_no_partial_files(spark, tmp_path, monkeypatch):
    write_workbook = workbooks.write_workbook

    def fail_first_attempt(stream, *args):
        if TaskContext.get().attemptNumber() == 0:
            stream.write(b"half a workbook")
            raise OSError("executor lost")
        return write_workbook(stream, *args)

    monkeypatch.setattr(workbooks, "write_workbook", fail_first_attempt)
    df = table(
        spark, [("AAA", date(2025, 1, 5)), ("BBB", None)], "station string, day date"
    )
    manifest_df = workbooks.export_workbooks(df, str(tmp_path), "report")
    assert row_multiset(manifest_df, "station", "data_rows") == Counter(
        [("AAA", 1), ("BBB", 1)]
    )
    assert [
        len(list(next(read_sheets(path.read_bytes())))) for path in tmp_path.iterdir()
    ] == [2, 2]


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(spark)


def test_executors_need_no_package_install_and_write_scratch_to_checkpoint_dir(
    tiny_tables, tmp_path
):
    script = f"""
import sys
sys.path.insert(0, {str(Path(schemas.__file__).parents[1])!r})
from shiftledger.queries import files
from shiftledger.session import build_session

spark = build_session(2, {{"spark.checkpoint.dir": {str(tmp_path / "shared")!r}}})
assert files.exported_workbook_totals(spark, {tiny_tables!r}).where("data_rows > 0").collect()
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, check=True, timeout=300
    )
    assert list((tmp_path / "shared").rglob("*.xlsx"))
