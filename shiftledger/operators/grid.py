"""Build gap-filled report grids so that dashboards have a row for every cell.

A full grid has about as many rows as there are timecard lines. It is therefore built at monthly grain,
with daily values stored in maps of at most 31 entries, and exploded to daily grain only after the last
join. Each shuffle then moves about 1/30 of the rows, and the daily grid is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.dates import year_month
from shiftledger.operators.relational import null_safe_join, cross_join_dimension
from shiftledger.operators.sizing import repartition_for_parallelism
from shiftledger.periods import Period
from shiftledger.schemas import TEAM_KEY, WORK_DATE
from shiftledger.storage.scratch import materialize


def build_monthly_grid(teams: DataFrame, bins: DataFrame, days: DataFrame) -> DataFrame:
    """Build one row per team, bin and month, with the month's report dates in the ``days`` array.

    The grid is partitioned by team, the only dimension that grows with the data.
    """
    months = days.groupBy(year_month(WORK_DATE).alias("year_month")).agg(
        F.collect_set(WORK_DATE).alias("days")
    )
    return cross_join_dimension(
        cross_join_dimension(repartition_for_parallelism(teams, *TEAM_KEY), bins),
        months,
    )


def attach_daily_map(
    grid: DataFrame,
    daily: DataFrame,
    on: Sequence[str],
    value_column: str,
    period: Period,
) -> DataFrame:
    """Join daily values to a monthly grid as a date-to-value map. ``daily`` must be unique per join key and day."""
    grouped = daily.filter(period.holds()).groupBy(
        *on, year_month(WORK_DATE).alias("year_month")
    )
    daily_maps = grouped.agg(
        F.map_from_entries(F.collect_list(F.struct(WORK_DATE, value_column))).alias(
            value_column
        )
    )
    return null_safe_join(grid, daily_maps, [*on, "year_month"], "left")


def explode_days(grid: DataFrame) -> DataFrame:
    """Explode a monthly grid into daily rows. Read its map columns with :func:`get_day_value`.

    The monthly grid is eagerly materialized, then repartitioned by station. Multiple outputs, including
    per-station workbooks, can then reuse the result without repeating the joins or shuffling daily rows.
    """
    return (
        repartition_for_parallelism(materialize(grid, "monthly-grid"), "station")
        .withColumn(WORK_DATE, F.explode("days"))
        .drop("days")
    )


def get_day_value(map_column: str) -> Column:
    """Return the map value for the row's work date, or null if there is no entry."""
    return F.try_element_at(map_column, WORK_DATE)


def has_day_entry(map_column: str) -> Column:
    """Check whether the map has an entry for the row's work date, even if its value is null."""
    return F.coalesce(
        F.array_contains(F.map_keys(map_column), F.col(WORK_DATE)), F.lit(False)
    )
