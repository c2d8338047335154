"""Data quality checks for invalid, late-arriving and missing timecards in the daily exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger import rules
from shiftledger.functions.aggregates import total_hours
from shiftledger.functions.dates import file_date
from shiftledger.operators.cleaning import (
    clean_employee_day,
    clean_timecards,
    has_employee_day,
)
from shiftledger.operators.ordering import top_n_per_group
from shiftledger.operators.relational import filter_not_null, null_safe_join
from shiftledger.operators.snapshots import file_priority_key, recent_snapshots
from shiftledger.periods import build_work_date_filter
from shiftledger.schemas import (
    CLOCK_TIME_COLUMNS,
    TIME_CODE_KEY,
    EMPLOYEE_DAY_KEY,
    HOURS,
    LINE_END,
    LINE_START,
    WORK_DATE,
)

_VALIDATION_RULES = {
    "no_employee": "employee_id IS NULL",
    "no_work_date": f"{WORK_DATE} IS NULL",
    "no_hours": f"{HOURS} IS NULL",
    "no_time": " OR ".join(f"{time_col} IS NULL" for time_col in CLOCK_TIME_COLUMNS),
    "end_before_start": f"{LINE_END} < {LINE_START}",
    "unknown_code": "_listed_code IS NULL",
    "unknown_dept": "_listed_dept IS NULL",
}


def with_validation_errors(
    lines: DataFrame, time_codes: DataFrame, stations: DataFrame
) -> DataFrame:
    """Add a ``faults`` array to cleaned lines, listing errors that would drop the line or null its day's hours."""
    known_codes = time_codes.selectExpr(
        *TIME_CODE_KEY, "true AS _listed_code"
    ).distinct()
    known_depts = stations.selectExpr(
        "dept_name AS dept", "true AS _listed_dept"
    ).distinct()
    joined = null_safe_join(
        null_safe_join(lines, known_codes, TIME_CODE_KEY, "left"),
        known_depts,
        ["dept"],
        "left",
    )
    errors = F.array_compact(
        F.array(
            *[
                F.when(F.expr(condition), rule_name)
                for rule_name, condition in _VALIDATION_RULES.items()
            ]
        )
    )
    return joined.select(*lines.columns, errors.alias("faults"))


def explode_validation_errors(validated_lines: DataFrame) -> DataFrame:
    """Return one row per line and validation error."""
    return validated_lines.select(
        "line_id", F.explode("faults").alias("fault"), "file_path"
    )


def lost_employee_days(
    history: DataFrame, exports: DataFrame, count: int = rules.RECENT_EXPORT_COUNT
) -> DataFrame:
    """Return exported employee-days that are missing from both the history and the latest ``count`` files."""
    lines = clean_timecards(exports).filter(has_employee_day())
    snapshots = lines.groupBy(*EMPLOYEE_DAY_KEY, "file_path").agg(
        F.count("*").alias("line_count"), total_hours().alias("hours")
    )
    top_priority = top_n_per_group(
        snapshots, EMPLOYEE_DAY_KEY, [file_priority_key()], 1, "rank"
    ).drop("rank")
    aged_out = top_priority.join(
        F.broadcast(recent_snapshots(exports, count).select("file_path")),
        "file_path",
        "left_anti",
    )
    history_keys = (
        history.filter(build_work_date_filter(lines))
        .select(*EMPLOYEE_DAY_KEY)
        .distinct()
    )
    return aged_out.join(
        history_keys, list(EMPLOYEE_DAY_KEY), "left_anti"
    ).withColumnRenamed("file_path", "source_file")


def compute_arrival_lag(exports: DataFrame) -> DataFrame:
    """Count employee-days by the lag in days between their work date and their first dated export.

    Work dates before the earliest export are excluded. The unpartitioned window for the cumulative share
    processes only one row per lag.
    """
    export_date = file_date("file_path")
    first_export_date = (
        exports.select("file_path").distinct().agg(F.min(export_date)).scalar()
    )
    lines = filter_not_null(clean_employee_day(exports), "employee_id").filter(
        F.col(WORK_DATE) >= first_export_date
    )
    employee_day_lags = lines.groupBy(*EMPLOYEE_DAY_KEY).agg(
        F.datediff(F.min(export_date), WORK_DATE).alias("lag_days")
    )
    lag_counts = (
        filter_not_null(employee_day_lags, "lag_days")
        .groupBy("lag_days")
        .agg(F.count("*").alias("employee_days"))
    )
    cumulative_window = Window.orderBy("lag_days")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("employee_days")
    return lag_counts.withColumn(
        "cumulative_share", total.over(cumulative_window) / total.over(full_window)
    )
