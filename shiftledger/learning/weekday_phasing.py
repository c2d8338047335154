"""Weekday weights for disaggregating a monthly forecast into daily values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger import rules
from shiftledger.functions.aggregates import total_hours
from shiftledger.operators.relational import filter_not_null
from shiftledger.schemas import BIN, HOURS, TEAM_KEY, WORK_DATE

_WEEKDAYS = range(7)
# A month has four or five of each weekday. With counts this uniform, each iteration of proportional fitting
# reduces the error by a factor of at least 80 regardless of the hours, so this many reach full precision.
_NUM_ITERATIONS = 10


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _update_weights(weights: Column, _: Column) -> Column:
    """Run one iteration: fit the month levels to the monthly totals, then the weights to the weekday totals."""

    def with_level(month: Column) -> Column:
        weighted_days = _array_sum(
            F.zip_with(month["day_counts"], weights, lambda days, weight: days * weight)
        )
        return month.withField("level", month["load"] / weighted_days)

    exposures = F.aggregate(
        F.transform("months", with_level),
        F.array_repeat(F.lit(0.0), 7),
        lambda acc, month: F.zip_with(
            acc, month["day_counts"], lambda total, days: total + days * month["level"]
        ),
    )
    return F.zip_with(
        "observed", exposures, lambda hours, exposure: hours.cast("double") / exposure
    )


def fit_weekday_weights(classified: DataFrame) -> DataFrame:
    """Fit ``daily regular hours = month level x weight`` and return the weight per team and weekday (1 is Monday).

    The seven weights average 1. Fitting the levels jointly prevents a busy month with five Fridays
    from inflating the Friday weight. Each team is fitted on a single row that holds its monthly totals.
    """
    regular_lines = filter_not_null(classified, WORK_DATE).filter(
        F.col(BIN) == rules.REGULAR_HOURS
    )
    daily_totals = (
        regular_lines.groupBy(*TEAM_KEY, WORK_DATE)
        .agg(F.sum(HOURS).alias("load"))
        .filter("load > 0")
    )
    weekday_sums = [
        F.sum(F.when(F.weekday(WORK_DATE) == day, F.col("load"))) for day in _WEEKDAYS
    ]
    monthly_totals = daily_totals.groupBy(
        *TEAM_KEY, F.trunc(WORK_DATE, "month").alias("month")
    ).agg(
        F.array(*weekday_sums).alias("by_weekday"),
        F.sum("load").cast("double").alias("load"),
    )
    occurs_five_times = "pmod(d - weekday(month), 7) < day(last_day(month)) - 28"
    day_counts = F.expr(
        f"transform(sequence(0, 6), d -> if({occurs_five_times}, 5, 4))"
    )
    team_totals = monthly_totals.groupBy(*TEAM_KEY).agg(
        F.sort_array(
            F.collect_list(F.struct("month", "load", day_counts.alias("day_counts")))
        ).alias("months"),
        F.array(*[total_hours(F.get("by_weekday", day)) for day in _WEEKDAYS]).alias(
            "observed"
        ),
    )
    fitted_weights = F.aggregate(
        F.sequence(F.lit(1), F.lit(_NUM_ITERATIONS)),
        F.array_repeat(F.lit(1.0), 7),
        _update_weights,
        lambda weights: F.transform(
            weights, lambda weight: 7 * weight / _array_sum(weights)
        ),
    )
    weights = team_totals.select(
        *TEAM_KEY, "observed", F.posexplode(fitted_weights).alias("day", "weight")
    )
    return weights.selectExpr(
        *TEAM_KEY, "day + 1 AS weekday", "observed[day] AS observed_hours", "weight"
    )
