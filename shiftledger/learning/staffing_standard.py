"""Estimate each team's fixed daily hours and additional hours per departure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.operators.classification import filter_worked_lines
from shiftledger.operators.relational import filter_not_null
from shiftledger.schemas import HOURS, TEAM_KEY, WORK_DATE

_EPSILON = 1e-9


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)


def staffing_standard(classified: DataFrame, departures: DataFrame) -> DataFrame:
    """Fit a least-squares regression of daily worked hours on departures per team, using the days that have both.

    If departures are constant, the slope is null and ``base_hours`` is the mean of the daily hours.
    """
    lines = filter_not_null(
        filter_worked_lines(classified), "station", WORK_DATE, HOURS
    )
    daily_hours = lines.groupBy(*TEAM_KEY, WORK_DATE).agg(F.sum(HOURS).alias("y"))
    observations = daily_hours.join(
        departures.withColumnRenamed("dep_flights_per_day", "x"), ["station", WORK_DATE]
    )
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    regression_stats = {
        "base_hours": F.when(x_varies, F.regr_intercept("y", "x")).otherwise(
            F.avg(F.col("y").cast("double"))
        ),
        "hours_per_departure": F.when(x_varies, F.regr_slope("y", "x")),
        "r_squared": F.when(x_varies & y_varies, F.regr_r2("y", "x")),
    }
    aggregations = [
        _snap_to_zero(value).alias(name) for name, value in regression_stats.items()
    ]
    return observations.groupBy(*TEAM_KEY).agg(
        F.count("*").alias("day_count"), *aggregations
    )
