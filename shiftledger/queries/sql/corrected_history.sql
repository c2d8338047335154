-- The history after exports have replaced the employee-days they hold.
WITH changes AS (
  SELECT * EXCLUDE (priority) FROM best_export_lines
  WHERE employee_id IS NOT NULL AND work_summary_work_date IS NOT NULL
)
SELECT *, NULL::VARCHAR AS source_file FROM timecard_history
ANTI JOIN changes USING (employee_id, work_summary_work_date)
UNION ALL
SELECT * FROM changes
