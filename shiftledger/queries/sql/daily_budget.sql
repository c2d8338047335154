-- Budgeted hours per day for each station, department, month and bin.
WITH squished AS (
  SELECT *, trim(regexp_replace(budget_month, '[\s\pZ\x0b\x85]+', ' ', 'g')) AS written
  FROM labor_budget
  WHERE department IS NOT NULL
), measures AS (
  SELECT station, department, days_in_month,
    strftime(try_strptime(
      regexp_extract(regexp_replace(written, '/(\d\d)$', '/20\1'), '^.*\D\d{4}$'), ['%b %d %Y', '%m/%d/%Y', '%m-%d-%Y']
    ), '%Y-%m') AS year_month,
    unnest(['Regular Hours', 'Sick Leave', 'Vacation', 'Training']) AS as_task_bins,
    unnest([total_hours_bud, total_sick_hours_bud, total_vac_hours_bud, total_training_hours_bud]) AS hours
  FROM squished
), summed AS (
  SELECT *, CASE WHEN count(hours) OVER peers = count(*) OVER peers THEN sum(hours) OVER peers END AS total
  FROM measures
  WINDOW peers AS (PARTITION BY station, department, year_month, as_task_bins)
)
SELECT DISTINCT station, department, year_month, as_task_bins,
  TRY_CAST(round_even(total / nullif(days_in_month, 0), 0) AS BIGINT) AS forecast_hours
FROM summed
