-- Every daily actual beside its forecast rate.
SELECT a.*, f.forecast_hours
FROM total_overtime a
LEFT JOIN daily_forecast f
  ON a.year_month = f.year_month AND a.as_task_bins = f.as_task_bins
  AND a.station IS NOT DISTINCT FROM f.station AND a.department = f.department
