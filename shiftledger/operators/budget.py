"""Convert monthly budget lines to daily rates."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftledger import rules
from shiftledger.functions.aggregates import strict_sum
from shiftledger.functions.dates import parse_date, year_month
from shiftledger.functions.numbers import daily_rate
from shiftledger.operators.relational import drop_matching_columns, filter_not_null
from shiftledger.schemas import BIN, FORECAST_KEY, TEAM_KEY

# Decimal sums are independent of row order, so rates ending in .5 round deterministically.
# NaN and infinite values cast to null, which makes their sum null.
_DECIMAL_TYPE = "decimal(30,10)"


def daily_budget(
    budget: DataFrame, bins: Mapping[str, str] = rules.BUDGET_BINS
) -> DataFrame:
    """Compute the daily budget in whole hours for each station, department, month and bin.

    Each measure is summed per month and divided by ``days_in_month``. Lines with conflicting day counts
    produce one row per distinct rate. Office staff, who have no department, are excluded.
    """
    lines = filter_not_null(
        drop_matching_columns(budget, rules.BUDGET_BREAKDOWN_PATTERN), "department"
    )
    # Pre-aggregate by the raw month value so that date parsing and the window see only a few rows per team and month.
    sum_exprs = [
        strict_sum(F.col(measure).try_cast(_DECIMAL_TYPE)).alias(measure)
        for measure in bins
    ]
    subtotals = lines.groupBy(*TEAM_KEY, "budget_month", "days_in_month").agg(
        *sum_exprs
    )
    subtotals = subtotals.withColumn(
        "year_month", year_month(parse_date("budget_month"))
    )

    month_window = Window.partitionBy(*TEAM_KEY, "year_month")
    totals = subtotals.withColumns(
        {measure: strict_sum(measure, month_window).cast("double") for measure in bins}
    )
    # Unlike unpivot, a generator preserves the window's partitioning, so deduplication needs no extra shuffle.
    bin_structs = [
        F.struct(F.lit(name).alias(BIN), F.col(measure).alias("hours"))
        for measure, name in bins.items()
    ]
    per_bin = totals.select("*", F.inline(F.array(*bin_structs)))
    return per_bin.select(
        *FORECAST_KEY, daily_rate("hours", "days_in_month").alias("forecast_hours")
    ).distinct()
