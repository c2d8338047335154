-- The daily report by measure, with running totals and the over-forecast flag.
WITH measures AS (
  SELECT * EXCLUDE (actual_hours, forecast_hours),
    unnest(['Actual Hours', 'Forecast Hours']) AS actual_vs_forecast,
    unnest([actual_hours, forecast_hours]) AS hours,
    unnest([
      CASE WHEN actual_hours > forecast_hours THEN 'red' WHEN actual_hours <= forecast_hours THEN 'black' END, 'black'
    ]) AS red_black
  FROM daily_report
  WHERE broad_cat IN ('Worked Hours', 'Unworked Hours', 'Training Hours')
)
SELECT * EXCLUDE (red_black),
  CASE WHEN count(hours) OVER so_far = count(*) OVER so_far THEN sum(hours) OVER so_far END::BIGINT AS mtd, red_black
FROM measures
WINDOW so_far AS (
  PARTITION BY station, department, as_task_bins, broad_cat, year_month, actual_vs_forecast
  ORDER BY work_summary_work_date
)
