-- The cleaned lines of eligible files that have an employee and a work date.
SELECT * EXCLUDE (file_date, priority)
FROM ranked_lines
WHERE employee_id IS NOT NULL AND work_summary_work_date IS NOT NULL
