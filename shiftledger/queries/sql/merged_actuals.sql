-- The daily actuals of several merges: of the latest 45 files, of all files, and as of two run dates.
WITH dated_runs AS (
  SELECT run_date, file_path
  FROM ranked_exports
  JOIN (VALUES (DATE '2025-02-08'), (DATE '2025-02-15')) runs (run_date) ON file_date <= run_date
  QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY priority) <= 45
), dated_sources AS (
  SELECT *, unnest(['2025-02-08', '2025-02-15']) AS run, 0 AS priority FROM timecard_history
  UNION ALL BY NAME
  SELECT *, run_date::VARCHAR AS run FROM ranked_lines JOIN dated_runs USING (file_path)
), merges AS (
  SELECT *, 'latest' AS run FROM merged_timecards
  UNION ALL BY NAME
  SELECT *, 'all' AS run FROM fully_merged_timecards
  UNION ALL BY NAME
  SELECT * FROM dated_sources
  QUALIFY priority = min(priority) OVER (PARTITION BY run, employee_id, work_summary_work_date)
)
SELECT run, work_summary_work_date, strftime(work_summary_work_date, '%Y-%m') AS year_month,
  as_categories AS as_task_bins, broad_cat, station, department,
  CASE WHEN count(work_detail_hours) = count(*) THEN trunc(sum(work_detail_hours))::BIGINT END AS actual_hours
FROM merges l
JOIN time_codes c
  ON l.hour_type_name IS NOT DISTINCT FROM c.hour_type_name AND l.time_code_name IS NOT DISTINCT FROM c.time_code_name
JOIN hour_bins b ON c.as_code_key IS NOT DISTINCT FROM b.bin_key
JOIN stations s ON l.dept IS NOT DISTINCT FROM s.dept_name
JOIN title_departments USING (job_desc)
WHERE as_categories IS NOT NULL
GROUP BY ALL
