"""Approximate aggregations using bounded-size sketches, which tasks build and merge instead of shuffling rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.dates import year_month
from shiftledger.operators.classification import filter_worked_lines
from shiftledger.operators.relational import filter_not_null
from shiftledger.schemas import EMPLOYEE_DAY_KEY, HOURS, TEAM_KEY, WORK_DATE

# 2**14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of each quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_headcount_sketches(classified: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of employee IDs and an exact ``line_count`` per station and month."""
    by_station_month = filter_not_null(classified, *EMPLOYEE_DAY_KEY).groupBy(
        "station", year_month(WORK_DATE).alias("year_month")
    )
    # Hash first so that empty IDs, which the sketch would otherwise skip, are counted.
    sketch = F.hll_sketch_agg(F.xxhash64("employee_id"), _HLL_LG_CONFIG_K)
    return by_station_month.agg(
        sketch.alias("sketch"), F.count("*").alias("line_count")
    )


def estimate_headcount_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct employees per station by month, by year and overall (``all``)."""
    period = F.explode(
        F.array("year_month", F.substring_index("year_month", "-", 1), F.lit("all"))
    )
    by_period = sketches.withColumn("period", period).groupBy("station", "period")
    headcount = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return by_period.agg(
        headcount.alias("employees"), F.sum("line_count").alias("line_count")
    )


def compute_daily_hours_quantiles(classified: DataFrame) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of hours worked per employee-day for each team."""
    by_employee_day = filter_not_null(
        filter_worked_lines(classified), *EMPLOYEE_DAY_KEY, HOURS
    ).groupBy(*TEAM_KEY, *EMPLOYEE_DAY_KEY)
    by_team = by_employee_day.agg(F.sum(HOURS).alias("length")).groupBy(*TEAM_KEY)
    team_stats = by_team.agg(
        F.count("*").alias("employee_days"),
        F.percentile_approx(
            "length", list(_QUANTILES.values()), _PERCENTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_cols = [
        F.get("quantiles", index).alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return team_stats.select(*TEAM_KEY, "employee_days", *quantile_cols)


def find_frequent_projects(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return each month's project codes that account for at least ``min_share`` of the lines with a code.

    Codes below half of ``min_share`` are never returned. The cutoff is midway between these two bounds, and the
    error of the frequent-items sketch is under a tenth of ``min_share``.
    """
    project_lines = filter_not_null(lines, WORK_DATE).filter(
        F.abs("project_code") < float("inf")
    )
    # Adding zero normalizes -0.0 to 0.0.
    top_k = F.expr(
        f"approx_top_k(project_code + 0D, {int(2 / min_share)}, {int(40 / min_share)})"
    )
    monthly = project_lines.groupBy(F.trunc(WORK_DATE, "month").alias("month"))
    monthly = monthly.agg(F.count("*").alias("month_lines"), top_k.alias("top"))
    project_counts = monthly.select(
        year_month("month").alias("year_month"),
        F.inline("top").alias("project_code", "line_count"),
        "month_lines",
    )
    return project_counts.filter(
        F.col("line_count") >= 0.75 * min_share * F.col("month_lines")
    )
