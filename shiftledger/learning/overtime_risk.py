"""Predict the probability that an employee works overtime on a given day.

The model is a logistic regression on features available at the start of the day: the employee's
historical overtime rate, the station's historical rate for that weekday, and the recent
network-wide rate, which captures seasonality.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftledger.functions.aggregates import sum_or_zero
from shiftledger.operators.classification import is_overtime_bin, filter_worked_lines
from shiftledger.operators.relational import filter_not_null
from shiftledger.schemas import EMPLOYEE_DAY_KEY, WORK_DATE
from shiftledger.storage.scratch import materialize

FEATURES = ("own_odds", "own_novelty", "station_odds", "station_novelty", "season_odds")
_SEASON_WINDOW_DAYS = 21


def _smoothed_log_odds(overtime_days: Column, total_days: Column) -> Column:
    """Return the log odds of overtime, smoothed toward a prior rate of 25%."""
    return F.log((overtime_days + 1) / (total_days - overtime_days + 3))


def _build_history_features(
    prefix: str,
    partition_cols: list[Column | str],
    overtime_days: Column,
    total_days: Column,
) -> dict[str, Column]:
    """Build the overtime log odds over a partition's prior dates, and a novelty score that falls as history grows."""
    history_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(WORK_DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overtime_days = sum_or_zero(overtime_days, history_window)
    total_days = sum_or_zero(total_days, history_window)
    return {
        f"{prefix}_odds": _smoothed_log_odds(overtime_days, total_days),
        f"{prefix}_novelty": 4 / (total_days + 4),
    }


def _count_overtime_days(employee_days: DataFrame, *group_cols: str) -> DataFrame:
    return employee_days.groupBy(*group_cols).agg(
        F.count_if("had_overtime").alias("overtime_days"), F.count("*").alias("days")
    )


def _compute_seasonal_log_odds(employee_days: DataFrame) -> DataFrame:
    """Compute the network-wide log odds of overtime over the trailing window before each date."""
    following_dates = F.sequence(
        F.date_add(WORK_DATE, 1), F.date_add(WORK_DATE, _SEASON_WINDOW_DAYS)
    )
    trailing_counts = _count_overtime_days(employee_days, WORK_DATE).withColumn(
        WORK_DATE, F.explode(following_dates)
    )
    return trailing_counts.groupBy(WORK_DATE).agg(
        _smoothed_log_odds(F.sum("overtime_days"), F.sum("days")).alias("season_odds")
    )


def build_employee_day_features(classified: DataFrame) -> DataFrame:
    """Return one row per worked employee-day, with the ``had_overtime`` label and features from earlier dates only."""
    employee_days = filter_not_null(
        filter_worked_lines(classified), *EMPLOYEE_DAY_KEY
    ).groupBy(*EMPLOYEE_DAY_KEY)
    # A day worked at several stations is deterministically assigned to one of them.
    employee_days = employee_days.agg(
        F.bool_or(is_overtime_bin()).alias("had_overtime"),
        F.min(F.xxhash64("station")).alias("site"),
    )
    employee_days = materialize(employee_days, "employee-days")

    station_features = _count_overtime_days(
        employee_days, "site", WORK_DATE
    ).withColumn("weekday", F.weekday(WORK_DATE))
    station_features = station_features.withColumns(
        _build_history_features(
            "station", ["site", "weekday"], F.col("overtime_days"), F.col("days")
        )
    )
    station_features = station_features.join(
        _compute_seasonal_log_odds(employee_days), WORK_DATE, "left"
    )
    station_features = station_features.withColumn(
        "season_odds", F.coalesce("season_odds", "station_odds")
    )
    employee_features = employee_days.withColumns(
        _build_history_features(
            "own", ["employee_id"], F.col("had_overtime").cast("int"), F.lit(1)
        )
    )
    return employee_features.join(station_features, ["site", WORK_DATE]).select(
        *EMPLOYEE_DAY_KEY, "had_overtime", *FEATURES
    )


def _with_feature_vector(employee_days: DataFrame) -> DataFrame:
    return employee_days.withColumn("features", array_to_vector(F.array(*FEATURES)))


def train(employee_days: DataFrame, model_folder: str) -> None:
    """Fit the model and save it.

    One synthetic row per class with all-zero features acts as a prior, so that a model can be
    fitted even if the training data is empty or contains no overtime.
    """
    prior = employee_days.sparkSession.range(2, numPartitions=1).selectExpr(
        "id = 1", *["0D"] * len(FEATURES)
    )
    examples = _with_feature_vector(
        employee_days.select("had_overtime", *FEATURES).union(prior)
    )
    labelled = examples.select(
        "features", F.col("had_overtime").cast("double").alias("label")
    )
    LogisticRegression(regParam=1e-3, tol=1e-4).fit(labelled).write().overwrite().save(
        model_folder
    )


def score(employee_days: DataFrame, model_folder: str) -> DataFrame:
    """Load the saved model and predict the overtime ``probability`` for each employee-day."""
    scored = LogisticRegressionModel.load(model_folder).transform(
        _with_feature_vector(employee_days)
    )
    return scored.select(
        *EMPLOYEE_DAY_KEY,
        "had_overtime",
        vector_to_array(F.col("probability"))[1].alias("probability"),
    )


def predict_overtime(
    classified: DataFrame, cutoff: date, model_folder: str
) -> DataFrame:
    """Train on the days before ``cutoff`` and score the days on or after it."""
    employee_days = materialize(
        build_employee_day_features(classified), "overtime-features"
    )
    train(employee_days.filter(F.col(WORK_DATE) < cutoff), model_folder)
    return score(employee_days.filter(F.col(WORK_DATE) >= cutoff), model_folder)
