"""Aggregate classified lines into whole hours per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger import rules
from shiftledger.functions.dates import MONTH_NAMES, year_month
from shiftledger.operators.classification import (
    Lookups,
    attach_department,
    attach_station,
    bin_time_codes,
    to_forecast_bin,
)
from shiftledger.operators.relational import filter_not_null
from shiftledger.schemas import BIN, CELL_KEY, HOURS, TEAM_KEY, WORK_DATE


def _aggregate_and_join_stations(
    binned_df: DataFrame, lookups: Lookups, *extra_keys: str
) -> DataFrame:
    """Pre-aggregate lines per cost centre, then join the stations, the only lookup that may be too large to broadcast.

    Lines with null hours are grouped separately, so downstream aggregations give the same result as on the raw lines.
    """
    grouped = binned_df.groupBy(
        WORK_DATE,
        BIN,
        "broad_cat",
        "dept",
        *extra_keys,
        F.isnull(HOURS).alias("unknown"),
    )
    return attach_station(
        grouped.agg(F.sum(HOURS).alias(HOURS)).drop("unknown"), lookups
    )


def aggregate_classified_hours(lines_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Classify lines and return the partial sums needed for the actuals, without shuffling raw lines or job titles."""
    return _aggregate_and_join_stations(
        attach_department(bin_time_codes(lines_df, lookups), lookups.title_rules),
        lookups,
        "department",
    )


def sum_whole_hours(skip_nulls: bool = False, only: Column | None = None) -> Column:
    """Sum a group's hours, optionally restricted to lines matching ``only``, then truncate toward zero.

    The result is null if any included line has null hours, unless ``skip_nulls`` is set.
    """
    is_included = F.lit(True) if only is None else only
    total = F.sum(F.when(is_included, F.col(HOURS))).cast("long")
    return (
        total
        if skip_nulls
        else F.when(~F.bool_or(is_included & F.isnull(HOURS)), total)
    )


def to_actuals_schema(cells_df: DataFrame) -> DataFrame:
    """Project aggregated cells with ``actual_hours`` onto the daily actuals schema."""
    return cells_df.select(
        WORK_DATE,
        year_month(WORK_DATE).alias("year_month"),
        BIN,
        "broad_cat",
        *TEAM_KEY,
        "actual_hours",
    )


def daily_actuals(classified_df: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Compute whole hours per work date, bin, broad category, station and department, for batch or streaming input."""
    return to_actuals_schema(
        classified_df.groupBy(*CELL_KEY).agg(
            sum_whole_hours(skip_nulls).alias("actual_hours")
        )
    )


def compute_actuals_with_overtime(
    classified_df: DataFrame, skip_nulls: bool = False
) -> DataFrame:
    """Compute the daily actuals plus an overtime subtotal, the sum of the overtime bins' already truncated hours.

    The overtime bins are aggregated as separate columns of their subtotal's group and then unpivoted,
    which avoids a second shuffle. Lines booked directly to the subtotal bin are excluded.
    """
    lines_df = classified_df.filter(F.col(BIN) != rules.TOTAL_OVERTIME)
    first_bin, second_bin = rules.OVERTIME_BINS
    is_second_bin = F.col(BIN) == second_bin
    aggregated_df = lines_df.groupBy(
        WORK_DATE, to_forecast_bin().alias("group"), "broad_cat", *TEAM_KEY
    ).agg(
        F.bool_or(~is_second_bin).alias("has_own"),
        sum_whole_hours(skip_nulls, only=~is_second_bin).alias("own"),
        F.bool_or(is_second_bin).alias("has_second"),
        sum_whole_hours(skip_nulls, only=is_second_bin).alias("second"),
    )
    null_propagating_sql = "if(has_own, own, 0) + if(has_second, second, 0)"
    subtotal_sql = (
        "coalesce(own + second, own, second)" if skip_nulls else null_propagating_sql
    )
    cells_df = aggregated_df.withColumn(
        "is_subtotal", F.col("group") == rules.TOTAL_OVERTIME
    ).selectExpr(
        "*",
        f"""stack(3,
            has_own, if(is_subtotal, '{first_bin}', group), own,
            has_second, '{second_bin}', second,
            is_subtotal, group, {subtotal_sql}
        ) AS (occurs, {BIN}, actual_hours)""",
    )
    return to_actuals_schema(cells_df.filter("occurs"))


def workgroup_hours(
    lines_df: DataFrame,
    lookups: Lookups,
    excluded_codes: Sequence[str] = rules.WORKGROUP_EXCLUDED_CODES,
    skip_nulls: bool = False,
) -> DataFrame:
    """Compute whole hours per day, bin, station and workgroup, for all titles. Lines with a null time code are excluded."""
    included_df = filter_not_null(lines_df, "time_code_name").filter(
        ~F.col("time_code_name").isin(list(excluded_codes))
    )
    station_hours_df = _aggregate_and_join_stations(
        bin_time_codes(included_df, lookups), lookups
    )
    grouped = station_hours_df.groupBy(
        WORK_DATE, BIN, "broad_cat", "station", "workgroup"
    )
    return grouped.agg(sum_whole_hours(skip_nulls).alias("hours"))


def pivot_to_forecast_layout(actuals_df: DataFrame) -> DataFrame:
    """Pivot each year's actuals into twelve monthly columns; months without hours are null."""
    month = F.month(WORK_DATE)
    hours = F.col("actual_hours")
    monthly_sums = [
        F.sum(F.when(month == month_no, hours)).alias(f"hours_{name}")
        for month_no, name in enumerate(MONTH_NAMES, 1)
    ]
    return (
        filter_not_null(actuals_df, WORK_DATE)
        .groupBy(F.year(WORK_DATE).alias("work_year"), *TEAM_KEY, BIN)
        .agg(*monthly_sums)
    )
