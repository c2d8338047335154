"""Tests that evaluate models on held-out data or verify the optimality conditions of their fit."""

import calendar
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftledger import schemas
from shiftledger.functions.text import squish
from shiftledger.learning.hours_forecast import forecast_daily_hours
from shiftledger.learning.overtime_risk import (
    FEATURES,
    build_employee_day_features,
    predict_overtime,
)
from shiftledger.learning.staffing_standard import staffing_standard
from shiftledger.learning.title_department import suggest_departments
from shiftledger.operators.classification import (
    classify_timecards,
    map_title_to_department,
)
from shiftledger.plans import derived, modelling
from shiftledger.queries import models
from shiftledger.queries.sql import build_standalone_sql
from shiftledger.sources.inputs import Inputs
from tests.building import row_multiset, line, lookups, table
from tests.comparing import connect

CLASSIFIED_SUBQUERY = f"({build_standalone_sql('classified_timecards')})"


def classify_lines(spark, lines):
    return classify_timecards(
        table(spark, lines, schemas.TIMECARD_HISTORY_SCHEMA), lookups(spark)
    )


def test_weekday_weights_reproduce_weekday_totals(spark, rough_tables):
    daily_hours = connect(rough_tables).sql(
        f"""SELECT station, department, work_summary_work_date, sum(work_detail_hours)::DOUBLE AS load FROM {CLASSIFIED_SUBQUERY}
        WHERE as_task_bins = 'Regular Hours' AND work_summary_work_date IS NOT NULL GROUP BY ALL HAVING load > 0"""
    )
    hours_by_team = defaultdict(lambda: defaultdict(lambda: np.zeros(7)))
    for station, department, day, hours in daily_hours.fetchall():
        hours_by_team[station, department][day.year, day.month][day.weekday()] += hours
    fitted = {
        row[:3]: row for row in models.weekday_phasing(spark, rough_tables).collect()
    }
    assert len(fitted) == 7 * len(hours_by_team)
    for team, hours_by_month in hours_by_team.items():
        rows = [fitted[(*team, weekday)] for weekday in range(1, 8)]
        weights = np.array([row.weight for row in rows])
        expected = np.zeros(7)
        for month, observed in hours_by_month.items():
            weighted_days = (
                np.count_nonzero(calendar.monthcalendar(*month), axis=0) * weights
            )
            expected += observed.sum() * weighted_days / weighted_days.sum()
        assert weights.mean() == pytest.approx(1)
        assert expected == pytest.approx(sum(hours_by_month.values()), rel=1e-12)
        assert [float(row.observed_hours) for row in rows] == pytest.approx(
            sum(hours_by_month.values())
        )


def test_staffing_standard_handles_zero_variance(spark):
    hours = {(100, 1): 10, (100, 2): 10, (200, 1): 4, (200, 2): 8}
    lines = [
        line("1", f"2025-01-0{day}", total, dept=dept)
        for (dept, day), total in hours.items()
    ]
    flights = [
        (date(2025, 1, day), *station_flights)
        for day in (1, 2)
        for station_flights in (("AAA", day), ("BBB", 3))
    ]
    departures = table(
        spark,
        flights,
        f"{schemas.WORK_DATE} date, station string, dep_flights_per_day long",
    )
    expected = [
        ("AAA", "RAMP", 2, 10.0, 0.0, None),
        ("BBB", "RAMP", 2, 6.0, None, None),
    ]
    assert row_multiset(
        staffing_standard(classify_lines(spark, lines), departures)
    ) == Counter(expected)


@pytest.mark.parametrize("tables", ["small_tables", "large_tables"])
def test_hours_forecast_outperforms_flat_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = (
        models.learn_hours_forecast(spark, data_dir)
        .toPandas()
        .astype({"actual_hours": float})
    )
    assert (result.predicted_hours >= 0).all() and np.isfinite(
        result.predicted_hours
    ).all()
    errors = (
        result[["predicted_hours", "baseline_hours"]]
        .sub(result.actual_hours, axis=0)
        .abs()
        .sum()
    )
    assert errors.predicted_hours <= 0.95 * errors.baseline_hours

    expected = connect(data_dir).sql(
        f"""SELECT station, department, 28,
          coalesce(sum(hours) FILTER (worked_on BETWEEN '2024-10-01' AND '2024-10-28'), 0),
          coalesce(sum(hours) FILTER (worked_on BETWEEN '2024-09-01' AND '2024-09-30'), 0) / 30
        FROM (SELECT *, work_summary_work_date AS worked_on, work_detail_hours::DOUBLE AS hours FROM {CLASSIFIED_SUBQUERY})
        WHERE broad_cat = 'Worked Hours' AND station IS NOT NULL
        GROUP BY 1, 2 HAVING bool_or(worked_on BETWEEN '2024-07-01' AND '2024-09-30')"""
    )
    assert {
        team: (len(days), days.actual_hours.sum(), days.baseline_hours.mean())
        for team, days in result.groupby(["station", "department"])
    } == {row[:2]: pytest.approx(row[2:]) for row in expected.fetchall()}


def test_hours_forecast_does_not_leak_future_data(spark, rough_tables):
    lines = derived.build_classified_lines(Inputs(spark, rough_tables))
    cutoff = date(2024, 6, 12)
    training_lines = lines.where(F.col(schemas.WORK_DATE) < cutoff)
    predictions = [
        row_multiset(forecast_daily_hours(df, cutoff, 10).drop("actual_hours"))
        for df in (lines, training_lines)
    ]
    assert predictions[0] == predictions[1]
    assert len({row[2] for row in predictions[0]}) == 10


def test_hours_forecast_is_exact_for_fixed_roster_with_short_history(spark):
    monday_lines = [
        line(employee, f"2025-01-{day:02d}", 8)
        for day in (6, 13, 20)
        for employee in "123"
    ]
    predicted = forecast_daily_hours(
        classify_lines(spark, monday_lines), date(2025, 1, 27), 7
    ).where("predicted_hours > 0")
    assert row_multiset(predicted, schemas.WORK_DATE, "predicted_hours") == Counter(
        [(date(2025, 1, 27), 24.0)]
    )


@pytest.mark.parametrize("tables", ["rough_tables", "large_tables"])
def test_overtime_risk_meets_auc_threshold_on_held_out_days(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = models.learn_overtime_risk(spark, data_dir)
    expected_labels = connect(data_dir).sql(
        f"""SELECT employee_id, work_summary_work_date, bool_or(as_task_bins LIKE 'Overtime %') FROM {CLASSIFIED_SUBQUERY}
        WHERE broad_cat = 'Worked Hours' AND employee_id IS NOT NULL AND work_summary_work_date >= '2024-10-01'
        GROUP BY ALL"""
    )
    assert row_multiset(result.drop("probability")) == Counter(
        expected_labels.fetchall()
    )
    scored = result.toPandas()
    positives = scored.had_overtime.sum()
    negatives = (~scored.had_overtime).sum()
    roc_auc = (
        scored.probability.rank()[scored.had_overtime].mean() - (positives + 1) / 2
    ) / negatives
    assert roc_auc >= 0.65
    assert scored.probability.between(0, 1).all()
    assert scored.probability.mean() == pytest.approx(
        scored.had_overtime.mean(), abs=0.1
    )


def test_overtime_features_do_not_leak_same_day_or_future_data(spark):
    def build_features(code):
        lines = [line("1", "2025-01-06", 8, "X15/DUTY")]
        lines += [
            line(employee, day, 8, code)
            for employee in "12"
            for day in ("2025-01-13", "2025-01-20")
        ]
        features = build_employee_day_features(classify_lines(spark, lines))
        return row_multiset(
            features.where(f"{schemas.WORK_DATE} = '2025-01-13'"),
            "employee_id",
            *FEATURES,
        )

    assert build_features("STD/DUTY") == build_features("X20/DUTY")


def test_overtime_risk_handles_empty_training_set(spark, tmp_path):
    lines = classify_lines(spark, [line("1", "2025-01-06", 8)])
    scored = predict_overtime(lines, date(2025, 1, 1), str(tmp_path / "model"))
    assert scored.first().probability == pytest.approx(0.5)


@pytest.mark.parametrize("tables", ["rough_tables", "large_tables"])
def test_shift_clusters_converge_with_low_inertia(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    shifts = connect(data_dir).sql(
        "SELECT DISTINCT employee_id, work_summary_start_time FROM timecard_history"
    )
    shift_counts = defaultdict(lambda: np.zeros(6))
    for employee, start in shifts.fetchall():
        if employee is not None and start is not None:
            shift_counts[employee][start.hour // 4] += 1
    rows = modelling.find_shift_patterns(
        Inputs(spark, data_dir), str(tmp_path)
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (employee, counts.sum()) for employee, counts in shift_counts.items()
    )

    profiles = np.array(
        [shift_counts[row.employee_id] / row.shift_count for row in rows]
    )

    def compute_assigned_centroids(labels):
        return np.array([profiles[labels == label].mean(axis=0) for label in labels])

    cluster_ids = np.array([row.cluster_id for row in rows])
    distances = np.linalg.norm(
        profiles - compute_assigned_centroids(cluster_ids), axis=1
    )
    assert [row.distance for row in rows] == pytest.approx(distances, abs=1e-9)
    assert (distances**2).sum() <= (
        (profiles - compute_assigned_centroids(profiles.argmax(axis=1))) ** 2
    ).sum() * 1.01

    stored_clusters = spark.read.parquet(str(tmp_path / "shift_patterns")).collect()
    assert {row.cluster_id: row.employees for row in stored_clusters} == Counter(
        cluster_ids
    )
    min_distances = np.min(
        [
            np.linalg.norm(profiles - row.mean_profile, axis=1)
            for row in stored_clusters
        ],
        axis=0,
    )
    assert (distances <= min_distances + 1e-12).mean() >= 0.98


@pytest.mark.parametrize("tables", ["rough_tables", "large_tables"])
def test_suggested_department_matches_rule_for_normalized_title(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rule_department = map_title_to_department(F.upper(squish("job_desc")))
    rows = (
        models.learn_title_department(spark, data_dir)
        .withColumn("rule", rule_department)
        .collect()
    )
    unmatched_sql = f"SELECT job_desc, dept, count(*) FROM ({build_standalone_sql('matched_lines')}) WHERE NOT has_department"
    expected = (
        connect(data_dir)
        .sql(f"{unmatched_sql} AND job_desc IS NOT NULL GROUP BY ALL")
        .fetchall()
    )
    assert Counter(row[:3] for row in rows) == Counter(expected)
    assert all(row.suggested_department and 0 <= row.confidence <= 1 for row in rows)
    is_correct = [row.suggested_department == row.rule for row in rows if row.rule]
    assert len(is_correct) >= 20 and np.mean(is_correct) >= 0.95


def test_uninformative_title_falls_back_to_cost_centre(spark):
    def get_suggestions(titles):
        lines = [line("1", None, 8, dept=dept, job=job) for job, dept in titles]
        suggested = suggest_departments(
            table(spark, lines, schemas.TIMECARD_HISTORY_SCHEMA)
        )
        return {row.job_desc: row.suggested_department for row in suggested.collect()}

    unlabelled = [("", 100), ("xyz", None), ("cabin  claener", 100)]
    expected = {"": "RAMP", "xyz": "CLEANER", "cabin  claener": "CLEANER"}
    assert (
        get_suggestions([("RAMP AGENT", 100), ("CABIN CLEANER", None), *unlabelled])
        == expected
    )
    assert get_suggestions(unlabelled) == dict.fromkeys(expected)
