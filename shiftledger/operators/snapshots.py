"""Merge overlapping daily exports so that each employee-day comes from exactly one source.

Source precedence is the history, then dated exports from newest to oldest, then undated exports,
with ties broken by ascending path. An export's priority depends only on its path, so it is consistent
across batch, incremental and streaming jobs. The ranking functions do not check file eligibility:
apply :func:`eligible_exports` first.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger import rules
from shiftledger.functions.dates import file_date
from shiftledger.functions.text import matches_any
from shiftledger.operators.cleaning import clean_detail_fields, clean_employee_day
from shiftledger.operators.relational import (
    add_pushdown_barrier,
    null_safe_join,
    require_columns,
    union_by_name,
)
from shiftledger.periods import build_work_date_filter
from shiftledger.schemas import EMPLOYEE_DAY_KEY
from shiftledger.storage.scratch import materialize

_UNDATED_AGE = 2**31 - 1


def is_eligible_export(
    path: Column, excluded: Sequence[str] = rules.EXCLUDED_EXPORT_PATTERNS
) -> Column:
    """Return a predicate for CSV paths that match no exclusion pattern."""
    return path.endswith(".csv") & ~matches_any(path, excluded)


def eligible_exports(
    exports: DataFrame, excluded: Sequence[str] = rules.EXCLUDED_EXPORT_PATTERNS
) -> DataFrame:
    """Filter exports to rows from eligible files."""
    return exports.filter(is_eligible_export(F.col("file_path"), excluded))


def file_priority_key() -> Column:
    """Return a sort key, derived only from ``file_path``, that orders files by precedence, preferred first."""
    age = F.coalesce(F.negate(F.unix_date(file_date("file_path"))), F.lit(_UNDATED_AGE))
    return F.struct(age.alias("age"), "file_path")


def summarize_export_files(exports: DataFrame) -> DataFrame:
    """Return one row per file with the date parsed from its name and its line count."""
    return exports.groupBy("file_path").agg(
        file_date("file_path").alias("file_date"), F.count("*").alias("line_count")
    )


def recent_snapshots(
    exports: DataFrame,
    file_count: int = rules.RECENT_EXPORT_COUNT,
    as_of: date | None = None,
) -> DataFrame:
    """Return the top ``file_count`` files by precedence, with a 1-based ``priority``.

    If ``as_of`` is set, only files dated on or before it are considered. The limit is applied
    first, so only the selected files pass through the single-partition window.
    """
    files = summarize_export_files(exports)
    if as_of:
        files = add_pushdown_barrier(files, "file_date").filter(
            F.col("file_date") <= as_of
        )
    priority = (
        F.row_number().over(Window.orderBy(file_priority_key())).alias("priority")
    )
    return (
        files.orderBy(file_priority_key())
        .limit(file_count)
        .select("file_path", "file_date", priority, "line_count")
    )


def recent_exports(
    exports: DataFrame,
    file_count: int = rules.RECENT_EXPORT_COUNT,
    as_of: date | None = None,
) -> DataFrame:
    """Return rows from the files chosen by :func:`recent_snapshots`, with each file's ``priority``.

    Eagerly collects up to ``file_count`` paths so that scans can prune the rest of the archive.
    """
    recent_files = (
        recent_snapshots(exports, file_count, as_of)
        .select("file_path", "priority")
        .toArrow()
    )
    recent_lines = exports.filter(
        F.col("file_path").isin(recent_files["file_path"].to_pylist())
    )
    return recent_lines.join(
        F.broadcast(exports.sparkSession.createDataFrame(recent_files)), "file_path"
    )


def without_files(exports: DataFrame, files: DataFrame) -> DataFrame:
    """Exclude rows from ``files``. Eagerly collects the min and max remaining paths to enable data skipping."""
    remaining_files = (
        exports.select("file_path").distinct().join(files, "file_path", "left_anti")
    )
    min_path, max_path = remaining_files.agg(
        F.min("file_path"), F.max("file_path")
    ).first()
    return exports.filter(F.col("file_path").between(min_path, max_path)).join(
        files, "file_path", "left_anti"
    )


def _min_priority_per_employee_day(
    lines: DataFrame, history: DataFrame | None
) -> DataFrame:
    """Return the minimum ``priority`` for each exported employee-day that is not in the history.

    The lines are scanned once, eagerly, and materialized as one row per employee-day. This gives Spark accurate
    size statistics, so later joins shuffle the lines only if the result is too large to broadcast. From the
    history, only the keys on matching dates are shuffled. Both sides are partially aggregated before their
    shuffle, so an employee-day with many lines does not cause skew.
    """
    min_priorities = materialize(
        lines.groupBy(*EMPLOYEE_DAY_KEY).agg(F.min("priority").alias("priority")),
        "claims",
        true_size=True,
    )
    if history is None:
        return min_priorities
    history_keys = (
        history.filter(build_work_date_filter(min_priorities))
        .select(*EMPLOYEE_DAY_KEY)
        .distinct()
    )
    return null_safe_join(min_priorities, history_keys, EMPLOYEE_DAY_KEY, "left_anti")


def select_preferred_files(
    lines: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return the preferred ``file_path`` for each employee-day not in the history. Supports any number of files."""
    min_priorities = _min_priority_per_employee_day(
        lines.withColumn("priority", file_priority_key()), history
    )
    return min_priorities.select(*EMPLOYEE_DAY_KEY, "priority.file_path")


def select_preferred_lines(lines: DataFrame, preferred_files: DataFrame) -> DataFrame:
    """Return each employee-day's lines from its preferred file. Spark splits skewed partitions in this join."""
    return null_safe_join(lines, preferred_files, preferred_files.columns, "left_semi")


def reconcile_export_lines(
    existing_lines: DataFrame, new_lines: DataFrame, history: DataFrame
) -> DataFrame:
    """Reconcile new export lines with the previously selected lines.

    Returns every line that was selected before (``held``) or is selected now (``wins``). Rows where the flags differ
    are changes to the merged timecards. Superseded lines are not needed, because they can never be selected again.
    """
    lines = union_by_name(
        [
            existing_lines.withColumn("held", F.lit(True)),
            new_lines.withColumn("held", F.lit(False)),
        ]
    )
    preferred_files = select_preferred_files(lines, history)
    flagged_lines = null_safe_join(
        lines,
        preferred_files.withColumn("wins", F.lit(True)),
        preferred_files.columns,
        "left",
    )
    return flagged_lines.withColumn("wins", F.isnotnull("wins")).filter("held OR wins")


def to_history_schema(lines: DataFrame) -> DataFrame:
    """Convert cleaned export lines to the history schema, with the file path as a final ``source_file`` column."""
    return lines.withColumn("source_file", F.col("file_path")).drop(
        "line_id", "file_path"
    )


def get_export_additions(
    history: DataFrame,
    exports: DataFrame,
    file_count: int | None = rules.RECENT_EXPORT_COUNT,
    as_of: date | None = None,
) -> DataFrame:
    """Return cleaned lines from the latest ``file_count`` raw exports for employee-days not in the history.

    Exports overlap, so most lines are discarded. Preferred files are resolved eagerly, and times and
    hours are parsed only for the selected lines. A ``file_count`` of ``None`` includes all files.
    """
    require_columns(history.columns, EMPLOYEE_DAY_KEY, "the timecard history")
    if file_count is None:
        lines = clean_employee_day(exports)
        lines = lines.filter(file_date("file_path") <= as_of) if as_of else lines
        return clean_detail_fields(
            select_preferred_lines(lines, select_preferred_files(lines, history))
        )
    lines = clean_employee_day(recent_exports(exports, file_count, as_of))
    return clean_detail_fields(
        select_preferred_lines(
            lines, _min_priority_per_employee_day(lines, history)
        ).drop("priority")
    )


def append_exports(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Append cleaned export lines to the history. History rows are unchanged and get a null ``source_file``."""
    return union_by_name([history, to_history_schema(lines)], fill_missing=True)


def merge_snapshots(
    history: DataFrame,
    exports: DataFrame,
    file_count: int | None = rules.RECENT_EXPORT_COUNT,
) -> DataFrame:
    """Append the result of :func:`get_export_additions` to the history. Idempotent for the same exports."""
    return append_exports(history, get_export_additions(history, exports, file_count))
