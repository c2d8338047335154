"""Rollups and trends of hours and overtime.

Lines are pre-aggregated by day or month, so each window partition is bounded by the number of calendar periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.aggregates import sum_or_zero, total_hours
from shiftledger.functions.dates import year_month
from shiftledger.functions.numbers import safe_divide
from shiftledger.operators.classification import is_overtime_bin, filter_worked_lines
from shiftledger.operators.ordering import top_n_per_group
from shiftledger.operators.relational import filter_not_null, null_safe_join
from shiftledger.schemas import BIN, EMPLOYEE_DAY_KEY, HOURS, TEAM_KEY, WORK_DATE

_ROLLUP_COLUMNS = ("year_month", *TEAM_KEY, "broad_cat", BIN)


def hours_rollup(classified: DataFrame) -> DataFrame:
    """Roll up line count, hours and exact headcount at every ``depth`` from the grand total to month, team and bin.

    Lines are pre-aggregated per employee before the rollup expands them into six grouping sets.
    """
    employee_totals = classified.withColumn(
        "year_month", year_month(WORK_DATE)
    ).groupBy(*_ROLLUP_COLUMNS, "employee_id")
    employee_totals = employee_totals.agg(
        F.count("*").alias("lines"), F.sum(HOURS).alias("hours")
    )
    totals = employee_totals.rollup(*_ROLLUP_COLUMNS).agg(
        (len(_ROLLUP_COLUMNS) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("lines").alias("line_count"),
        total_hours("hours").alias("hours"),
        F.count_distinct("employee_id").alias("employees"),
    )
    return totals.select("depth", *_ROLLUP_COLUMNS, "line_count", "hours", "employees")


def compute_year_over_year(actuals: DataFrame) -> DataFrame:
    """Compare monthly and year-to-date hours with the same periods of the prior year."""
    month = F.trunc(WORK_DATE, "month").alias("month")
    monthly_hours = (
        filter_not_null(actuals, WORK_DATE)
        .groupBy(month, *TEAM_KEY, BIN)
        .agg(sum_or_zero("actual_hours").alias("hours"))
    )
    # Ordered by YYYYMM, an offset of -100 is one year back, and -11 never reaches the previous December.
    series_window = Window.partitionBy(*TEAM_KEY, BIN).orderBy(
        F.year("month") * 100 + F.month("month")
    )

    def sum_hours_between(start_offset: int, end_offset: int) -> Column:
        return sum_or_zero(
            "hours", series_window.rangeBetween(start_offset, end_offset)
        )

    comparison = monthly_hours.select(
        year_month("month").alias("year_month"),
        *TEAM_KEY,
        BIN,
        "hours",
        sum_hours_between(-11, 0).alias("ytd_hours"),
        sum_hours_between(-100, -100).alias("prior_hours"),
        sum_hours_between(-111, -100).alias("prior_ytd_hours"),
    )
    return comparison.withColumn(
        "change_ratio", safe_divide(F.expr("hours - prior_hours"), "prior_hours")
    )


def trailing_overtime_share(classified: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute overtime's share of hours per team and work date over the trailing ``window_days`` calendar days."""
    daily = filter_not_null(filter_worked_lines(classified), WORK_DATE).groupBy(
        *TEAM_KEY, WORK_DATE
    )
    daily = daily.agg(
        F.sum(HOURS).alias("all_hours"),
        F.sum(F.when(is_overtime_bin(), F.col(HOURS))).alias("overtime"),
    )
    trailing_window = (
        Window.partitionBy(*TEAM_KEY).orderBy("day_no").rangeBetween(1 - window_days, 0)
    )
    trailing_totals = daily.withColumn("day_no", F.unix_date(WORK_DATE)).select(
        *TEAM_KEY,
        WORK_DATE,
        total_hours("all_hours", trailing_window).alias("worked_hours"),
        total_hours("overtime", trailing_window).alias("overtime_hours"),
        F.count("*").over(trailing_window).alias("days_worked"),
    )
    return trailing_totals.withColumn(
        "overtime_share",
        F.when(
            F.col("worked_hours") > 0, safe_divide("overtime_hours", "worked_hours")
        ),
    )


def top_overtime_employees(classified: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` employees by overtime per month and station, with their share of the station total."""
    group_cols = ["year_month", "station"]
    lines = (
        filter_not_null(classified, *EMPLOYEE_DAY_KEY)
        .filter(is_overtime_bin())
        .withColumn("year_month", year_month(WORK_DATE))
    )
    employee_totals = (
        lines.groupBy(*group_cols, "employee_id")
        .agg(F.sum(HOURS).alias("overtime_hours"))
        .filter("overtime_hours > 0")
    )
    top_employees = top_n_per_group(
        employee_totals,
        group_cols,
        [F.desc("overtime_hours"), "employee_id"],
        count,
        "rank_no",
    )
    station_totals = employee_totals.groupBy(*group_cols).agg(
        F.sum("overtime_hours").alias("station_hours")
    )
    share = safe_divide("overtime_hours", "station_hours").alias("station_share")
    return null_safe_join(top_employees, station_totals, group_cols).select(
        *group_cols, "rank_no", "employee_id", "overtime_hours", share
    )
