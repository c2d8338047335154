"""Short-range forecast of each team's daily worked hours.

Expected hours are the product of the team's recent weekly level, its long-run day-of-week share
and a seasonal factor: the network-wide change over the same period last year. Hours are worked in
whole shifts and the median minimizes absolute error, so the expected value is then converted to
the median of a Poisson-distributed shift count.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.functions.aggregates import total_hours
from shiftledger.operators.classification import filter_worked_lines
from shiftledger.operators.relational import filter_not_null
from shiftledger.periods import Period
from shiftledger.schemas import TEAM_KEY, TOTAL_HOURS_TYPE, WORK_DATE
from shiftledger.storage.scratch import materialize

HOURS_PER_SHIFT = 8.0
# Exponential decay with a half-life of 4 weeks for the level and 32 weeks for the day-of-week shares.
_LEVEL_DECAY = 0.5 ** (1 / 4)
_SHARE_DECAY = 0.5 ** (1 / 32)
# Last year's seasonal change is shrunk by half when it is based on this many hours.
_SHRINKAGE_HOURS = 8_000.0
_WEEKS_PER_YEAR = 52
_ACTIVE_MONTHS = 3


def _decayed_load(decay: float, weeks_ago: Column) -> Column:
    return F.when(weeks_ago >= 0, F.col("load") * F.pow(decay, weeks_ago))


def _total_level_weight(weeks_ago: Column) -> Column:
    """Sum the level decay weights over all weeks since the first record, including weeks without data."""
    return (1 - F.pow(_LEVEL_DECAY, F.max(weeks_ago) + 1)) / (1 - _LEVEL_DECAY)


def _network_scale_factor(history: DataFrame, horizon: Period) -> Column:
    """Return the network-wide factor that scales a team's decayed load to its expected weekly hours over the horizon."""
    year = timedelta(weeks=_WEEKS_PER_YEAR)
    prior_year_weeks_ago = F.col("weeks_ago") - _WEEKS_PER_YEAR
    prior_year_hours = F.sum(
        F.when(Period(horizon.first - year, horizon.last - year).holds(), F.col("load"))
    )
    prior_year_level = F.try_divide(
        F.sum(_decayed_load(_LEVEL_DECAY, prior_year_weeks_ago)),
        _total_level_weight(prior_year_weeks_ago),
    )
    relative_change = (
        F.try_divide(
            prior_year_hours * 7 / min(horizon.day_count, year.days), prior_year_level
        )
        - 1
    )
    seasonal_factor = 1 + F.coalesce(
        relative_change * prior_year_hours / (prior_year_hours + _SHRINKAGE_HOURS),
        F.lit(0.0),
    )
    return history.agg(
        seasonal_factor / _total_level_weight(F.col("weeks_ago"))
    ).scalar()


def forecast_daily_hours(
    classified: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily hours from ``cutoff`` onward for teams active in the preceding three months.

    Predictions use only data before ``cutoff``. Each row also includes the day's actual hours and a
    baseline: the average daily hours over the preceding month.
    """
    horizon = Period(cutoff, cutoff + timedelta(days=horizon_days - 1))
    team_days = (
        filter_not_null(filter_worked_lines(classified), "station")
        .filter(F.col(WORK_DATE) <= horizon.last)
        .groupBy(*TEAM_KEY, WORK_DATE)
    )
    daily_hours = materialize(team_days.agg(total_hours().alias("hours")), "team-days")

    work_date = F.col(WORK_DATE)
    horizon_start = F.lit(cutoff)
    history = daily_hours.filter(work_date < horizon_start).withColumns(
        {
            "weeks_ago": F.floor((F.datediff(horizon_start, work_date) - 1) / 7),
            "load": F.greatest(F.col("hours").cast("double"), F.lit(0.0)),
        }
    )
    baseline_start = F.add_months(horizon_start, -1)
    long_run_load = _decayed_load(_SHARE_DECAY, F.col("weeks_ago"))
    team_stats = history.groupBy(*TEAM_KEY).agg(
        F.max(work_date).alias("last_seen"),
        total_hours(F.when(work_date >= baseline_start, F.col("hours")))
        .cast("double")
        .alias("last_month"),
        F.sum(_decayed_load(_LEVEL_DECAY, F.col("weeks_ago"))).alias("recent"),
        F.sum(long_run_load).alias("long_run"),
        F.array(
            *[
                F.sum(F.when(F.weekday(work_date) == weekday, long_run_load))
                for weekday in range(7)
            ]
        ).alias("by_weekday"),
    )
    active_teams = team_stats.filter(
        F.col("last_seen") >= F.add_months(horizon_start, -_ACTIVE_MONTHS)
    )
    forecast_days = active_teams.withColumn(WORK_DATE, F.explode(horizon.days()))

    weekday_share = F.try_divide(F.get("by_weekday", F.weekday(work_date)), "long_run")
    expected_hours = F.coalesce(
        F.col("recent") * _network_scale_factor(history, horizon) * weekday_share,
        F.lit(0.0),
    )
    return forecast_days.join(
        daily_hours.filter(horizon.holds()), [*TEAM_KEY, WORK_DATE], "left"
    ).select(
        *TEAM_KEY,
        WORK_DATE,
        F.coalesce("hours", F.lit(0)).cast(TOTAL_HOURS_TYPE).alias("actual_hours"),
        (F.col("last_month") / F.datediff(horizon_start, baseline_start)).alias(
            "baseline_hours"
        ),
        (F.floor(expected_hours / HOURS_PER_SHIFT + 1 / 3) * HOURS_PER_SHIFT).alias(
            "predicted_hours"
        ),
    )
