-- Exact hours against the forecast on every day of 2024.
WITH series AS (
  SELECT *, unnest(['Regular Hours', 'Sick Leave', 'Training', 'Vacation', 'Total Overtime']) AS as_task_bins
  FROM (SELECT DISTINCT station, department FROM classified_timecards)
), grid AS (
  SELECT *, DATE '2024-01-01' + unnest(range(366))::INTEGER AS work_summary_work_date FROM series
)
SELECT g.work_summary_work_date, g.station, g.department, g.as_task_bins,
  coalesce(sum(l.work_detail_hours), 0)::DECIMAL(28, 6) AS actual_hours, f.forecast_hours
FROM grid g
LEFT JOIN classified_timecards l
  ON g.work_summary_work_date = l.work_summary_work_date
  AND g.station IS NOT DISTINCT FROM l.station AND g.department = l.department
  AND g.as_task_bins = if(l.as_task_bins IN ('Overtime 1.5', 'Overtime 2.0'), 'Total Overtime', l.as_task_bins)
LEFT JOIN daily_forecast f
  ON strftime(g.work_summary_work_date, '%Y-%m') = f.year_month AND g.as_task_bins = f.as_task_bins
  AND g.station IS NOT DISTINCT FROM f.station AND g.department = f.department
GROUP BY ALL
