-- Hours by code on which the best recent export disagrees with the history.
WITH shared AS (
  SELECT DISTINCT employee_id, work_summary_work_date, source_file
  FROM best_export_lines
  SEMI JOIN timecard_history USING (employee_id, work_summary_work_date)
  WHERE priority <= 45
), sides AS (
  SELECT *, true AS is_stored FROM timecard_history
  UNION ALL BY NAME
  SELECT * EXCLUDE (source_file), false AS is_stored FROM best_export_lines
), sums AS (
  SELECT employee_id, work_summary_work_date, hour_type_name, time_code_name, source_file,
    coalesce(sum(work_detail_hours) FILTER (is_stored), 0)::DECIMAL(28, 6) AS history_hours,
    coalesce(sum(work_detail_hours) FILTER (NOT is_stored), 0)::DECIMAL(28, 6) AS export_hours
  FROM sides
  JOIN shared USING (employee_id, work_summary_work_date)
  GROUP BY ALL
)
SELECT *, (export_hours - history_hours)::DECIMAL(28, 6) AS difference FROM sums WHERE export_hours <> history_hours
