-- Each employee-day's lines in the best file that holds it.
SELECT * EXCLUDE (line_id, file_path, file_date), file_path AS source_file
FROM ranked_lines
QUALIFY priority = min(priority) OVER (PARTITION BY employee_id, work_summary_work_date)
