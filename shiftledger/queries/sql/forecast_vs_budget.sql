-- Daily forecast rates beside daily budget rates.
SELECT coalesce(b.year_month, f.year_month) AS year_month, coalesce(b.station, f.station) AS station,
  coalesce(b.department, f.department) AS department, coalesce(b.as_task_bins, f.as_task_bins) AS as_task_bins,
  b.forecast_hours AS budget_hours, f.forecast_hours,
  CASE WHEN f.department IS NULL THEN 'budget_only' WHEN b.department IS NULL THEN 'forecast_only' ELSE 'both' END
    AS coverage,
  f.forecast_hours - b.forecast_hours AS difference
FROM daily_budget b
FULL JOIN (SELECT * FROM daily_forecast WHERE department IS NOT NULL AND as_task_bins <> 'Total Overtime') f
  ON b.year_month = f.year_month AND b.as_task_bins = f.as_task_bins
  AND b.station IS NOT DISTINCT FROM f.station AND b.department = f.department
