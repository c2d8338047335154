"""Queries that fit planning models to the timecards."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftledger.learning.hours_forecast import forecast_daily_hours
from shiftledger.learning.staffing_standard import staffing_standard
from shiftledger.learning.title_department import suggest_departments
from shiftledger.learning.weekday_phasing import fit_weekday_weights
from shiftledger.plans import derived, modelling
from shiftledger.sources.inputs import Inputs
from shiftledger.storage.scratch import new_scratch_path

# Train/test split: models train on dates before the cutoff and are evaluated on dates on or after it.
DEFAULT_CUTOFF = date(2024, 10, 1)


def weekday_phasing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each team's weekday weights, controlling for month effects."""
    return fit_weekday_weights(derived.build_classified_lines(Inputs(spark, data_dir)))


def learn_staffing_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each team's fixed daily hours and marginal hours per departure."""
    inputs = Inputs(spark, data_dir)
    return staffing_standard(
        derived.build_classified_lines(inputs), derived.build_departures(inputs)
    )


def learn_hours_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_days: int = 28,
) -> DataFrame:
    """Backtest each team's predicted daily hours against a flat daily rate baseline."""
    return forecast_daily_hours(
        derived.build_classified_lines(Inputs(spark, data_dir)), cutoff, horizon_days
    )


def learn_overtime_risk(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict the probability of overtime for each employee-day on or after the cutoff."""
    return modelling.score_overtime_risk(
        Inputs(spark, data_dir), new_scratch_path(spark, "overtime-risk"), cutoff
    )


def learn_shift_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employees into six shift patterns by start time."""
    return modelling.find_shift_patterns(
        Inputs(spark, data_dir), new_scratch_path(spark, "shift-patterns")
    )


def learn_title_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a department for each job title that matches no rule."""
    return suggest_departments(Inputs(spark, data_dir).history)
