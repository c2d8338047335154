-- What each daily forecast rate adds up to over its month.
SELECT year_month, station, department, as_task_bins,
  forecast_hours * day(last_day((year_month || '-01')::DATE)) AS month_forecast
FROM daily_forecast
