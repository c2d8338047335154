-- Monthly actual against forecast hours, including either without the other.
WITH sides AS (
  SELECT *, 'actual_only' AS side FROM total_overtime
  WHERE year_month IS NOT NULL
    AND as_task_bins IN ('Regular Hours', 'Sick Leave', 'Training', 'Vacation', 'Total Overtime')
  UNION ALL BY NAME
  SELECT *, 'forecast_only' AS side FROM month_forecasts
), totals AS (
  SELECT year_month, station, department, as_task_bins, if(min(side) = max(side), min(side), 'both') AS coverage,
    coalesce(sum(actual_hours), 0)::BIGINT AS actual_hours, max(month_forecast) AS forecast_hours
  FROM sides
  GROUP BY ALL
)
SELECT *, actual_hours - forecast_hours AS variance_hours, variance_hours / nullif(forecast_hours, 0) AS variance_ratio
FROM totals
