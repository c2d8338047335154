-- The overtime forecasts with one row per month, each job under its department.
WITH cells AS (
  SELECT station, job_desc, job_key, strptime(heading, '%b_%Y') AS first_day, raw_value
  FROM overtime_forecast_2024 UNPIVOT INCLUDE NULLS (raw_value FOR heading IN (COLUMNS('_2024$')))
  UNION ALL
  SELECT station, job_desc, job_key, strptime(heading, '%b_%y'), raw_value
  FROM overtime_forecast_2025 UNPIVOT INCLUDE NULLS (raw_value FOR heading IN (COLUMNS('_25$')))
)
SELECT station, department, 'Total Overtime' AS as_task_bins,
  strftime(first_day, '%Y-%m') AS year_month, day(last_day(first_day))::INTEGER AS days_in_month, raw_value,
  TRY_CAST(regexp_extract(replace(trim(raw_value, ' ' || chr(9)), ',', ''), '^[0-9]+$') AS INTEGER)::BIGINT
    AS monthly_hours
FROM cells c
JOIN (SELECT DISTINCT job_desc, job_key, department FROM planned_job_departments) j
  ON c.job_desc IS NOT DISTINCT FROM j.job_desc AND c.job_key IS NOT DISTINCT FROM j.job_key
