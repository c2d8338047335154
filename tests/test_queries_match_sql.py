"""Tests that every query expressible in SQL returns the same rows as its reference SQL."""

import pytest

from shiftledger.queries import analyses, audits, exports, files, models, reports, steps
from shiftledger.queries.sql import build_standalone_sql
from tests.comparing import assert_matches_sql

SQL_NAME_BY_QUERY = {
    reports.daily_report: "daily_report",
    reports.budget_report_long: "budget_report",
    reports.month_to_date_report: "month_to_date_report",
    reports.workgroup_hours: "workgroup_hours",
    reports.calendar_report: "calendar_report",
    reports.classify_timecards: "classified_timecards",
    reports.daily_actuals: "daily_actuals",
    reports.total_overtime: "total_overtime",
    reports.actuals_in_forecast_layout: "actuals_in_forecast_layout",
    reports.hours_forecast_long: "hours_forecast_long",
    reports.overtime_forecast_long: "overtime_forecast_long",
    reports.daily_forecast: "daily_forecast",
    reports.daily_budget: "daily_budget",
    reports.attach_forecast: "actuals_with_forecast",
    reports.daily_departures: "daily_departures",
    reports.number_flight_legs: "numbered_flight_legs",
    steps.binned_lines: "binned_timecards",
    steps.stationed_lines: "stationed_timecards",
    steps.lines_with_department: "timecards_with_department",
    steps.planned_job_departments: "planned_job_departments",
    steps.planner_labels: "planner_labels",
    steps.planned_value_readings: "planned_value_readings",
    steps.actuals_of_report_months: "actuals_of_report_months",
    steps.filled_cells: "filled_cells",
    steps.cells_with_training_forecast: "cells_with_training_forecast",
    steps.masked_cells: "masked_cells",
    steps.captioned_cells: "captioned_cells",
    exports.eligible_export_lines: "eligible_export_lines",
    exports.archive_files: "archive_files",
    files.category_workbooks: "category_workbook_rows",
    files.file_manifest: "file_manifest",
    files.history_via_csv: "history_via_csv",
    files.dated_copy_totals: "dated_copy_totals",
    exports.recent_snapshots: "recent_snapshots",
    exports.clean_timecards: "clean_timecards",
    exports.sort_by_date: "lines_by_date",
    exports.merge_snapshots: "merged_timecards",
    exports.export_faults: "export_faults",
    exports.lost_employee_days: "lost_employee_days",
    exports.export_arrival_lag: "export_arrival_lag",
    exports.employee_day_versions: "employee_day_versions",
    exports.ignored_corrections: "ignored_corrections",
    exports.actuals_restatement: "actuals_restatement",
    exports.corrected_history: "corrected_history",
    exports.incremental_daily_actuals: "fully_merged_actuals",
    exports.restarted_daily_run: "restarted_daily_run",
    audits.lookup_problems: "lookup_problems",
    audits.dropped_hours_audit: "line_fates",
    audits.unmapped_values: "unmapped_values",
    audits.truncation_loss: "truncation_loss",
    audits.overlapping_punches: "overlapping_punches",
    audits.daily_hours_outliers: "daily_hours_outliers",
    audits.audit_sample: "audit_sample",
    audits.forecast_cell_audit: "forecast_cell_audit",
    analyses.monthly_variance: "monthly_variance",
    analyses.month_end_projection: "month_end_projection",
    analyses.forecast_vs_budget: "forecast_vs_budget",
    analyses.forecast_overruns: "forecast_overruns",
    analyses.hours_rollup: "hours_rollup",
    analyses.year_over_year_hours: "year_over_year_hours",
    analyses.trailing_overtime_share: "trailing_overtime_share",
    analyses.top_overtime_employees: "top_overtime_employees",
    analyses.monthly_hours_per_departure: "monthly_hours_per_departure",
    analyses.daily_hours_per_departure: "daily_hours_per_departure",
    analyses.hourly_staffing: "hourly_staffing",
    analyses.staff_at_departure: "staff_at_departure",
    analyses.employee_assignment_spells: "assignment_spells",
    analyses.headcount_movements: "headcount_movements",
    analyses.sick_spells: "sick_spells",
    analyses.work_sessions: "work_sessions",
    analyses.labor_pools: "labor_pools",
    models.learn_staffing_standard: "staffing_standard",
}


@pytest.mark.parametrize("query", SQL_NAME_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_sql_on_rough_tables(spark, rough_tables, query):
    assert_matches_sql(
        query(spark, rough_tables),
        build_standalone_sql(SQL_NAME_BY_QUERY[query]),
        rough_tables,
    )


def test_daily_report_matches_sql_on_large_tables(spark, large_tables):
    assert_matches_sql(
        reports.daily_report(spark, large_tables),
        build_standalone_sql("daily_report"),
        large_tables,
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.daily_report,
        exports.sort_by_date,
        exports.corrected_history,
        exports.incremental_daily_actuals,
    ],
    ids=lambda query: query.__name__,
)
def test_jobs_that_persist_tables_accept_empty_inputs(spark, empty_tables, query):
    assert_matches_sql(
        query(spark, empty_tables),
        build_standalone_sql(SQL_NAME_BY_QUERY[query]),
        empty_tables,
        empty=True,
    )
