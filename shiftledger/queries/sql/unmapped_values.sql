-- The code pairs, cost centres and titles that nothing maps.
SELECT kind, value_1, value_2, count(*) AS line_count, coalesce(sum(work_detail_hours), 0)::DECIMAL(28, 6) AS hours,
  count(DISTINCT employee_id) AS employees,
  min(work_summary_work_date) AS first_date, max(work_summary_work_date) AS last_date
FROM (
  SELECT 'code_pair' AS kind, hour_type_name AS value_1, time_code_name AS value_2, *
  FROM matched_lines WHERE NOT has_code
  UNION ALL
  SELECT 'dept', dept::VARCHAR, NULL, * FROM matched_lines WHERE NOT has_station
  UNION ALL
  SELECT 'job_desc', job_desc, NULL, * FROM matched_lines WHERE NOT has_department
)
GROUP BY ALL
