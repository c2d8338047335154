-- Where the running month will end against its forecast.
WITH spent AS (
  SELECT station, department, as_task_bins, forecast_hours AS rate, (
    SELECT coalesce(sum(actual_hours), 0)::BIGINT FROM current_actuals a
    WHERE a.station IS NOT DISTINCT FROM f.station AND a.department = f.department AND a.as_task_bins = f.as_task_bins
      AND work_summary_work_date BETWEEN DATE '2025-02-01' AND DATE '2025-02-14'
  ) AS mtd_hours
  FROM daily_forecast f
  WHERE year_month = '2025-02' AND department IS NOT NULL AND forecast_hours IS NOT NULL
)
SELECT * EXCLUDE (rate), rate * 28 AS month_forecast, mtd_hours + rate * 14 AS projected_hours,
  (month_forecast - mtd_hours) / 14 AS hours_left_per_day, projected_hours > month_forecast AS over_forecast
FROM spent
