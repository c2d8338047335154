"""Impact analysis of time code and bin lookup revisions on previously reported hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.aggregates import sum_or_zero, total_hours
from shiftledger.functions.dates import year_month
from shiftledger.operators.classification import (
    Lookups,
    attach_department,
    attach_station,
)
from shiftledger.operators.relational import null_safe_join, union_by_name
from shiftledger.schemas import BIN, TIME_CODE_KEY, HOURS, WORK_DATE


def compute_change_impact(
    lines: DataFrame, current: Lookups, revised: Lookups
) -> DataFrame:
    """Compare lines and hours per month, station, code pair and bin under the current and revised lookups.

    Only groups whose line count changes are returned. A code that moves to another bin appears under both bins.
    Lines are scanned once and pre-aggregated before the lookup joins. Both versions use the current stations and
    title rules.
    """
    with_department = attach_department(lines, current.title_rules)
    by_month_and_code = with_department.groupBy(
        F.trunc(WORK_DATE, "month").alias("month"), "dept", *TIME_CODE_KEY
    )
    with_station = attach_station(
        by_month_and_code.agg(F.count("*").alias("lines"), F.sum(HOURS).alias("hours")),
        current,
    )
    versions = {"old": current, "new": revised}
    codes = union_by_name(
        lookups.binned_codes().withColumn("side", F.lit(version))
        for version, lookups in versions.items()
    )
    agg_exprs = [
        agg_func(F.when(F.col("side") == version, F.col(measure))).alias(
            f"{version}_{measure}"
        )
        for measure, agg_func in (("lines", sum_or_zero), ("hours", total_hours))
        for version in versions
    ]
    binned = null_safe_join(with_station, codes, TIME_CODE_KEY)
    grouped = binned.groupBy(
        year_month("month").alias("year_month"),
        "station",
        *TIME_CODE_KEY,
        BIN,
        "broad_cat",
    )
    return grouped.agg(*agg_exprs).filter("old_lines != new_lines")
