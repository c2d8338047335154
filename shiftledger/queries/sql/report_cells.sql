-- Every cell of the twelve rolling months with its actual and its rate, before anything is filled or hidden.
WITH days AS (
  SELECT DISTINCT work_summary_work_date, year_month
  FROM current_actuals
  WHERE work_summary_work_date BETWEEN DATE '2024-03-01' AND DATE '2025-02-28'
), with_bins AS (
  SELECT *, unnest(
    (SELECT list(DISTINCT {as_task_bins: as_categories, broad_cat: broad_cat}) FROM hour_bins), recursive := true
  )
  FROM days
), with_stations AS (
  SELECT *, unnest((SELECT list(DISTINCT station) FROM current_actuals)) AS station FROM with_bins
), grid AS (
  SELECT *, unnest((SELECT list(DISTINCT department) FROM current_actuals)) AS department FROM with_stations
)
SELECT g.work_summary_work_date, g.as_task_bins, g.station, g.department, g.broad_cat, g.year_month,
  a.actual_hours, a.department IS NOT NULL AS has_actuals, f.forecast_hours AS rate
FROM grid g
LEFT JOIN current_actuals a
  ON g.work_summary_work_date = a.work_summary_work_date AND g.as_task_bins = a.as_task_bins
  AND g.broad_cat IS NOT DISTINCT FROM a.broad_cat
  AND g.station IS NOT DISTINCT FROM a.station AND g.department = a.department
LEFT JOIN daily_forecast f
  ON g.year_month = f.year_month AND g.as_task_bins = f.as_task_bins
  AND g.station IS NOT DISTINCT FROM f.station AND g.department = f.department
