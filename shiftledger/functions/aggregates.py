"""Sum aggregations for reports, which either propagate nulls or treat them as zero."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from shiftledger.schemas import HOURS, TOTAL_HOURS_TYPE


def strict_sum(value: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum per group or over a window, returning null if any value is null."""
    total = F.sum(value)
    has_null = F.bool_or(F.isnull(value))
    if over is not None:
        total = total.over(over)
        has_null = has_null.over(over)
    return F.when(~has_null, total)


def sum_or_zero(value: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum the non-null values per group or over a window, returning 0 if there are none."""
    total = F.sum(value)
    return F.coalesce(total if over is None else total.over(over), F.lit(0))


def total_hours(hours: Column | str = HOURS, over: WindowSpec | None = None) -> Column:
    """Sum the non-null hours as an exact decimal, returning 0 if there are none."""
    return sum_or_zero(hours, over).cast(TOTAL_HOURS_TYPE)
