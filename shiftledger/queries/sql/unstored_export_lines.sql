-- The best export lines of the employee-days that the history lacks.
SELECT * FROM best_export_lines l
WHERE NOT EXISTS (
  SELECT 1 FROM timecard_history h
  WHERE h.employee_id IS NOT DISTINCT FROM l.employee_id
    AND h.work_summary_work_date IS NOT DISTINCT FROM l.work_summary_work_date
)
