-- Forecast hours per day for each station, department, month and bin.
SELECT station, department, year_month, as_task_bins,
  round_even(avg(monthly_hours) / max(days_in_month), 0)::BIGINT AS forecast_hours
FROM forecast_cells
WHERE as_task_bins IN ('Regular Hours', 'Sick Leave', 'Training', 'Vacation', 'Total Overtime')
GROUP BY ALL
