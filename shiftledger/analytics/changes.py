"""Timecard change detection across exports, and the resulting restatements of reported actuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger import rules
from shiftledger.functions.aggregates import total_hours
from shiftledger.functions.dates import file_date
from shiftledger.operators.actuals import sum_whole_hours
from shiftledger.operators.classification import Lookups, classify_timecards
from shiftledger.operators.cleaning import (
    clean_employee_day,
    clean_timecards,
    has_employee_day,
)
from shiftledger.operators.relational import (
    add_pushdown_barrier,
    filter_not_null,
    union_by_name,
)
from shiftledger.operators.snapshots import get_export_additions, recent_exports
from shiftledger.periods import build_work_date_filter
from shiftledger.schemas import (
    CELL_KEY,
    TIME_CODE_KEY,
    EMPLOYEE_DAY_KEY,
    HOURS,
    TOTAL_HOURS_TYPE,
)

_CONTENT_COLUMNS = (*TIME_CODE_KEY, "dept", HOURS)


def _content_digest() -> Column:
    """Return a 128-bit digest of a group's lines that is order-independent but sensitive to duplicates.

    Summing hashes allows partial aggregation before the shuffle, so an employee-day's lines are never collected.
    """
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    hash_inputs = [*_CONTENT_COLUMNS, *map(F.isnull, _CONTENT_COLUMNS)]
    return F.struct(
        *[
            F.sum(F.xxhash64(F.lit(seed), *hash_inputs).cast("decimal(28,0)"))
            for seed in (1, 2)
        ]
    )


def employee_day_versions(exports: DataFrame) -> DataFrame:
    """Build the version history (SCD Type 2) of each employee-day from the dated exports, with validity ranges."""
    lines = clean_timecards(exports).filter(has_employee_day())
    snapshots = lines.groupBy(*EMPLOYEE_DAY_KEY, "file_path").agg(
        file_date("file_path").alias("file_date"),
        _content_digest().alias("content"),
        F.count("*").alias("line_count"),
        total_hours().alias("hours"),
    )
    snapshots = filter_not_null(
        add_pushdown_barrier(snapshots, "file_date"), "file_date"
    )
    employee_day_window = Window.partitionBy(*EMPLOYEE_DAY_KEY)
    version_window = employee_day_window.orderBy("file_date", F.desc("file_path"))
    version_starts = snapshots.withColumns(
        {
            "file_no": F.row_number().over(version_window),
            "previous": F.lag("content").over(version_window),
            "files": F.count("*").over(employee_day_window),
        }
    ).filter("NOT (content <=> previous)")
    return version_starts.select(
        *EMPLOYEE_DAY_KEY,
        F.row_number().over(version_window).alias("version_no"),
        F.col("file_path").alias("first_file"),
        F.col("file_date").alias("valid_from"),
        F.lead("file_date").over(version_window).alias("valid_to"),
        (
            F.coalesce(F.lead("file_no").over(version_window), F.col("files") + 1)
            - F.col("file_no")
        ).alias("file_count"),
        "line_count",
        "hours",
    )


def ignored_corrections(
    history: DataFrame, exports: DataFrame, count: int = rules.RECENT_EXPORT_COUNT
) -> DataFrame:
    """Return hours by time code where the highest-priority recent export differs from the history.

    The merge ignores these corrections because the history takes precedence. Lines are pre-aggregated by source
    and code, so window partitions stay small even for skewed employee-days.
    """
    export_lines = clean_timecards(recent_exports(exports, count)).filter(
        has_employee_day()
    )
    history_lines = filter_not_null(history, "employee_id").filter(
        build_work_date_filter(export_lines)
    )
    compare_cols = [*EMPLOYEE_DAY_KEY, *TIME_CODE_KEY, HOURS]
    lines = union_by_name(
        [
            export_lines.select(*compare_cols, "priority", "file_path"),
            history_lines.select(*compare_cols),
        ],
        fill_missing=True,
    )
    hours_by_code = lines.groupBy(
        *EMPLOYEE_DAY_KEY, *TIME_CODE_KEY, "priority", "file_path"
    ).agg(F.sum(HOURS).alias("hours"))

    employee_day_window = Window.partitionBy(*EMPLOYEE_DAY_KEY)
    in_both_sources = hours_by_code.withColumns(
        {
            "source_file": F.min_by("file_path", "priority").over(employee_day_window),
            "in_history": F.bool_or(F.isnull("priority")).over(employee_day_window),
        }
    ).filter("in_history AND source_file IS NOT NULL")
    totals = in_both_sources.groupBy(
        *EMPLOYEE_DAY_KEY, *TIME_CODE_KEY, "source_file"
    ).agg(
        total_hours(F.expr("if(file_path IS NULL, hours, NULL)")).alias(
            "history_hours"
        ),
        total_hours(F.expr("if(file_path = source_file, hours, NULL)")).alias(
            "export_hours"
        ),
    )
    difference = F.expr("export_hours - history_hours").cast(TOTAL_HOURS_TYPE)
    return totals.withColumn("difference", difference).filter("difference != 0")


def actuals_restatement(
    history: DataFrame,
    exports: DataFrame,
    lookups: Lookups,
    old_run: date,
    new_run: date,
    count: int = rules.RECENT_EXPORT_COUNT,
    skip_nulls: bool = False,
) -> DataFrame:
    """Return the daily actuals cells that differ between two runs, each using the exports as of its run date.

    Only work dates present in the exports can differ, so the rest of the history is pruned from the scan.
    """
    cleaned_exports = clean_employee_day(exports)
    run_inputs = [
        history.filter(build_work_date_filter(cleaned_exports)).withColumn(
            "run", F.explode(F.lit(["old", "new"]))
        )
    ]
    for run_label, run_date in (("old", old_run), ("new", new_run)):
        run_inputs.append(
            get_export_additions(history, exports, count, as_of=run_date).withColumn(
                "run", F.lit(run_label)
            )
        )
    merged = union_by_name(run_inputs, fill_missing=True)

    hours_by_run = (
        classify_timecards(merged, lookups)
        .groupBy(*CELL_KEY, "run")
        .agg(sum_whole_hours(skip_nulls).alias("hours"))
    )
    cells = hours_by_run.groupBy(*CELL_KEY).agg(
        F.expr(
            "CASE WHEN NOT bool_or(run = 'old') THEN 'insert' WHEN NOT bool_or(run = 'new') THEN 'delete' "
            "ELSE 'update' END AS change_type"
        ),
        F.expr("max(hours) FILTER (WHERE run = 'old') AS old_hours"),
        F.expr("max(hours) FILTER (WHERE run = 'new') AS new_hours"),
    )
    return cells.filter("change_type != 'update' OR NOT (old_hours <=> new_hours)")
