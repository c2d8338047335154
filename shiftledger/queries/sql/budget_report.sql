-- Every cell of the run's year, once with its actual and once with its budgeted hours.
WITH actuals AS (
  SELECT * FROM merged_actuals WHERE run = 'latest'
), days AS (
  SELECT DISTINCT work_summary_work_date, year_month FROM actuals WHERE year(work_summary_work_date) = 2025
), with_bins AS (
  SELECT *, unnest(
    (SELECT list(DISTINCT {as_task_bins: as_categories, broad_cat: broad_cat}) FROM hour_bins), recursive := true
  )
  FROM days
), with_stations AS (
  SELECT *, unnest((SELECT list(DISTINCT station) FROM actuals)) AS station FROM with_bins
), grid AS (
  SELECT *, unnest((SELECT list(DISTINCT department) FROM actuals)) AS department FROM with_stations
)
SELECT g.work_summary_work_date, g.as_task_bins, g.station, g.department, g.broad_cat, g.year_month,
  unnest(['Actual Hours', 'Forecast Hours']) AS actual_vs_forecast,
  unnest([coalesce(a.actual_hours, 0), coalesce(b.forecast_hours, 0)]) AS hours
FROM grid g
LEFT JOIN actuals a
  ON g.work_summary_work_date = a.work_summary_work_date AND g.as_task_bins = a.as_task_bins
  AND g.broad_cat IS NOT DISTINCT FROM a.broad_cat
  AND g.station IS NOT DISTINCT FROM a.station AND g.department = a.department
LEFT JOIN daily_budget b
  ON a.year_month = b.year_month AND a.as_task_bins = b.as_task_bins
  AND a.station IS NOT DISTINCT FROM b.station AND a.department = b.department
