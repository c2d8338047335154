"""Audits of report inputs: truncation loss, overlapping punches, daily outliers and rejected forecast cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.aggregates import strict_sum, sum_or_zero, total_hours
from shiftledger.functions.dates import (
    MICROS_PER_MINUTE,
    floor_div,
    to_micros,
    year_month,
)
from shiftledger.functions.text import strip_padding
from shiftledger.operators.actuals import sum_whole_hours
from shiftledger.operators.intervals import non_overlapping_start
from shiftledger.operators.ordering import top_n_per_group
from shiftledger.operators.relational import filter_not_null, null_safe_join
from shiftledger.schemas import (
    BIN,
    CELL_KEY,
    EMPLOYEE_DAY_KEY,
    LINE_END,
    LINE_START,
    FORECAST_KEY,
    TEAM_KEY,
    WORK_DATE,
)
from shiftledger.storage.scratch import materialize


def truncation_loss(classified: DataFrame, skip_nulls: bool = False) -> DataFrame:
    """Split logged hours per month and team into reported, lost to truncation and lost to null propagation."""
    cells = classified.groupBy(*CELL_KEY).agg(
        total_hours().alias("logged"), sum_whole_hours(skip_nulls).alias("reported")
    )
    return cells.groupBy(year_month(WORK_DATE).alias("year_month"), *TEAM_KEY).agg(
        total_hours("logged").alias("logged_hours"),
        sum_or_zero("reported").alias("reported_hours"),
        F.count_if(F.isnull("reported")).alias("null_cells"),
        total_hours(F.when(F.isnull("reported"), F.col("logged"))).alias(
            "lost_to_nulls"
        ),
        total_hours(F.col("logged") - F.col("reported")).alias("lost_to_truncation"),
    )


def overlapping_punches(worked_lines: DataFrame) -> DataFrame:
    """Return employee-days with overlapping timecard lines and the number of double-counted minutes."""
    start, end = (
        floor_div(to_micros(time_col), MICROS_PER_MINUTE)
        for time_col in (LINE_START, LINE_END)
    )
    spans = (
        filter_not_null(worked_lines, *EMPLOYEE_DAY_KEY)
        .withColumns({"start": start, "end": end})
        .filter("end > start")
    )
    spans_by_start = spans.groupBy(*EMPLOYEE_DAY_KEY, "start").agg(
        F.max("end").alias("end"),
        F.count("*").alias("lines"),
        F.sum(F.expr("end - start")).alias("clocked"),
    )
    with_coverage = spans_by_start.withColumn(
        "covered",
        F.greatest(F.col("end") - non_overlapping_start(EMPLOYEE_DAY_KEY), F.lit(0)),
    )
    daily_totals = with_coverage.groupBy(*EMPLOYEE_DAY_KEY).agg(
        F.sum("lines").alias("line_count"),
        F.sum("clocked").alias("clocked_minutes"),
        F.sum("covered").alias("covered_minutes"),
    )
    return daily_totals.withColumn(
        "overlap_minutes", F.expr("clocked_minutes - covered_minutes")
    ).filter("overlap_minutes > 0")


def find_daily_outliers(actuals: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return cells more than ``threshold`` median absolute deviations from the median for their series and weekday.

    Each window partition has one row per week of history, so exact medians are cheap.
    """
    weekday_window = Window.partitionBy(*TEAM_KEY, BIN, "broad_cat", "weekday")
    scored = (
        filter_not_null(actuals, WORK_DATE, "actual_hours")
        .withColumn("weekday", F.weekday(WORK_DATE))
        .withColumn("median_hours", F.median("actual_hours").over(weekday_window))
        .withColumn(
            "mad_hours",
            F.median(F.expr("abs(actual_hours - median_hours)")).over(weekday_window),
        )
        .withColumn(
            "score", F.expr("(actual_hours - median_hours) / greatest(mad_hours, 1)")
        )
    )
    return scored.filter(F.abs("score") > threshold).select(
        *CELL_KEY, "actual_hours", "median_hours", "mad_hours", "score"
    )


def sample_employee_days(
    classified: DataFrame, size: int = 20, seed: str = "audit"
) -> DataFrame:
    """Return a stratified sample of ``size`` employee-days per station and month, with sampling weights.

    Rows with the lowest seeded hashes are selected, so the sample is reproducible from the seed.
    """
    stratum_cols = ["station", "year_month"]
    employee_days = (
        filter_not_null(classified, *EMPLOYEE_DAY_KEY)
        .groupBy("station", *EMPLOYEE_DAY_KEY)
        .agg(total_hours().alias("hours"))
    )
    employee_days = materialize(
        employee_days.withColumn("year_month", year_month(WORK_DATE)), "employee-days"
    )
    sample_hash = F.sha2(
        F.concat_ws("|", F.lit(seed), "employee_id", F.col(WORK_DATE).cast("string")),
        256,
    )
    sampled = top_n_per_group(
        employee_days.withColumn("ticket", sample_hash),
        stratum_cols,
        ["ticket"],
        size,
        "draw_no",
    )
    weights = employee_days.groupBy(*stratum_cols).agg(
        (F.count("*") / F.least(F.count("*"), F.lit(size))).alias("weight")
    )
    return null_safe_join(sampled, weights, stratum_cols).select(
        *stratum_cols, *EMPLOYEE_DAY_KEY, "ticket", "hours", "weight"
    )


def forecast_cell_audit(cells: DataFrame) -> DataFrame:
    """Label each forecast cell as ``used``, ``blank`` or ``rejected``, and add its group's count, mean and sum.

    The group aggregates are joined back because a window would put all cells of a large group in one task.
    """
    is_non_blank = strip_padding("raw_value") != ""
    status = (
        F.when(F.isnotnull("monthly_hours"), "used")
        .when(is_non_blank, "rejected")
        .otherwise("blank")
    )
    group_stats = cells.groupBy(*FORECAST_KEY).agg(
        F.count("*").alias("group_cells"),
        F.avg("monthly_hours").alias("group_mean"),
        strict_sum("monthly_hours").alias("group_sum"),
    )
    return null_safe_join(
        cells.withColumn("cell_status", status), group_stats, FORECAST_KEY, "left"
    )
