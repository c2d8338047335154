"""Sweep-line operations that process time spans in start order to avoid pairwise comparisons.

Callers pre-aggregate each group's spans that start in the same minute or slot. Window size is then
bounded by the number of time slots, even for a badge shared by thousands of people.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.dates import MICROS_PER_HOUR, floor_div, to_micros
from shiftledger.schemas import LINE_END, LINE_START

MAX_LINE_HOURS = 24


def build_valid_spans(lines: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` in microseconds, keeping lines with a positive duration of at most 24 hours."""
    spans = lines.withColumns(
        {"start": to_micros(LINE_START), "end": to_micros(LINE_END)}
    )
    return spans.filter(f"end - start BETWEEN 1 AND {MAX_LINE_HOURS * MICROS_PER_HOUR}")


def split_at_midnight(spans: DataFrame, units_per_day: int) -> DataFrame:
    """Split each span into one row per ``day`` it overlaps, with ``start`` and ``end`` as offsets from midnight."""
    days = F.sequence(
        floor_div(F.col("start"), units_per_day),
        floor_div(F.col("end") - 1, units_per_day),
    )
    return spans.withColumn("day", F.explode(days)).withColumns(
        {
            "start": F.expr(f"greatest(start - day * {units_per_day}, 0)"),
            "end": F.expr(f"least(end - day * {units_per_day}, {units_per_day})"),
        }
    )


def max_preceding_end(
    partition_by: Sequence[str], start: str = "start", end: str = "end"
) -> Column:
    """Return the maximum end of the preceding spans in the group, or null for the first span."""
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(start)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(end).over(preceding_window)


def non_overlapping_start(partition_by: Sequence[str], end: str = "end") -> Column:
    """Return a span's start after trimming overlap with earlier spans in its group; at or past its end if fully covered."""
    return F.greatest("start", max_preceding_end(partition_by, end=end))


def assign_run_number(
    partition_by: Sequence[str], order_by: str, is_run_start: Column | str
) -> Column:
    """Number the runs in each group from 1, incrementing wherever ``is_run_start`` is true."""
    running_window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.count_if(is_run_start).over(running_window).cast("int")
