-- The successive contents of each employee-day in the dated exports.
WITH copies AS (
  SELECT employee_id, work_summary_work_date, file_path, file_date, priority,
    list_sort(list([hour_type_name, time_code_name, dept::VARCHAR, work_detail_hours::VARCHAR])) AS content,
    count(*) AS line_count, coalesce(sum(work_detail_hours), 0)::DECIMAL(28, 6) AS hours
  FROM ranked_lines
  WHERE file_date IS NOT NULL AND employee_id IS NOT NULL AND work_summary_work_date IS NOT NULL
  GROUP BY ALL
), compared AS (
  SELECT *, content IS DISTINCT FROM lag(content) OVER (
    PARTITION BY employee_id, work_summary_work_date ORDER BY priority DESC
  ) AS differs
  FROM copies
), numbered AS (
  SELECT *, count_if(differs) OVER (PARTITION BY employee_id, work_summary_work_date ORDER BY priority DESC)::INTEGER
    AS version_no
  FROM compared
)
SELECT employee_id, work_summary_work_date, version_no, arg_max(file_path, priority) AS first_file,
  min(file_date) AS valid_from,
  lead(min(file_date)) OVER (PARTITION BY employee_id, work_summary_work_date ORDER BY version_no) AS valid_to,
  count(*) AS file_count, min(line_count) AS line_count, min(hours) AS hours
FROM numbered
GROUP BY employee_id, work_summary_work_date, version_no
