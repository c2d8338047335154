"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from shiftledger.analytics import sketches
from shiftledger.queries import analyses
from shiftledger.queries.sql import build_standalone_sql
from tests.building import row_multiset
from tests.comparing import connect

KEYED_LINES_SQL = f"({build_standalone_sql('classified_timecards')}) WHERE employee_id IS NOT NULL AND work_summary_work_date IS NOT NULL"


def test_headcounts_are_within_five_percent(spark, rough_tables):
    exact = connect(rough_tables).sql(
        f"""SELECT station, period, count(DISTINCT employee_id), count(*)
        FROM (
          SELECT *, unnest([strftime(work_summary_work_date, '%Y-%m'), year(work_summary_work_date)::TEXT, 'all'])
            AS period
          FROM {KEYED_LINES_SQL}
        ) GROUP BY ALL"""
    )
    expected = {
        row[:2]: (pytest.approx(row[2], rel=0.05, abs=2), row[3])
        for row in exact.fetchall()
    }
    assert {
        row[:2]: row[2:]
        for row in analyses.approx_headcount(spark, rough_tables).collect()
    } == expected


def test_headcount_sketches_stay_compact_and_merge_at_high_cardinality(spark):
    lines_df = spark.range(600_000).selectExpr(
        "'AAA' AS station",
        "string(id % 250000) AS employee_id",
        "make_date(2024, int(id / 200000) + 1, 1) AS work_summary_work_date",
    )
    sketches_df = sketches.build_headcount_sketches(lines_df)
    assert max(len(row.sketch) for row in sketches_df.collect()) < 17_000
    headcounts = {
        row.period: row.employees
        for row in sketches.estimate_headcount_by_period(sketches_df).collect()
    }
    expected_by_month = dict.fromkeys(["2024-01", "2024-02", "2024-03"], 200_000)
    assert headcounts == pytest.approx(
        expected_by_month | {"2024": 250_000, "all": 250_000}, rel=0.05
    )


def test_day_length_quantiles_are_observed_values_within_rank_tolerance(
    spark, rough_tables
):
    exact = connect(rough_tables).sql(
        f"""SELECT station, department, list(length ORDER BY length)
        FROM (
          SELECT station, department, sum(work_detail_hours) AS length FROM {KEYED_LINES_SQL}
          AND broad_cat = 'Worked Hours' AND work_detail_hours IS NOT NULL
          GROUP BY station, department, employee_id, work_summary_work_date
        ) GROUP BY ALL"""
    )
    lengths_by_team = {row[:2]: row[2] for row in exact.fetchall()}
    estimates = analyses.approx_day_length_quantiles(spark, rough_tables).collect()
    assert {row[:2]: row.employee_days for row in estimates} == {
        team: len(days) for team, days in lengths_by_team.items()
    }
    for row in estimates:
        lengths = lengths_by_team[row[:2]]
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(lengths, value) + 1
            max_rank = bisect_right(lengths, value)
            tolerance = 0.005 * len(lengths) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(lengths)
                <= max_rank + tolerance
            )


def test_frequent_projects_match_exact_counts_within_tolerance(spark, rough_tables):
    exact = connect(rough_tables).sql(
        """SELECT strftime(work_summary_work_date, '%Y-%m') AS period, project_code, count(*),
          sum(count(*)) OVER (PARTITION BY period)
        FROM timecard_history WHERE work_summary_work_date IS NOT NULL AND isfinite(project_code) GROUP BY 1, 2"""
    )
    exact_counts = {row[:2]: row[2:] for row in exact.fetchall()}
    estimates = {
        row[:2]: row[2:]
        for row in analyses.approx_frequent_projects(spark, rough_tables).collect()
    }
    assert {
        key
        for key, (line_count, total) in exact_counts.items()
        if line_count >= 0.01 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        line_count, total = exact_counts[key]
        assert line_count >= 0.005 * total and estimate == (
            pytest.approx(line_count, abs=0.005 * total),
            total,
        )


def test_finds_frequent_projects_in_long_tail_distribution(spark):
    lines_df = spark.range(500_000).selectExpr(
        "DATE '2024-01-01' AS work_summary_work_date",
        "double(CASE WHEN id % 1000 < 10 THEN -1 WHEN id % 1000 < 14 THEN -2 ELSE id END) AS project_code",
    )
    frequent_df = sketches.find_frequent_projects(lines_df)
    assert row_multiset(frequent_df, "project_code", "month_lines") == Counter(
        [(-1.0, 500_000)]
    )
    assert frequent_df.first().line_count == pytest.approx(5_000, abs=500)
