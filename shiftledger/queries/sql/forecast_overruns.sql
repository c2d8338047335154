-- The months in which a team used up a forecast.
WITH running AS (
  SELECT f.*, work_summary_work_date, work_detail_hours, sum(work_detail_hours) OVER (
    PARTITION BY f.year_month, f.station, f.department, f.as_task_bins ORDER BY work_summary_work_date
  ) AS so_far
  FROM classified_timecards l
  JOIN month_forecasts f
    ON strftime(l.work_summary_work_date, '%Y-%m') = f.year_month
    AND l.station IS NOT DISTINCT FROM f.station AND l.department = f.department
    AND if(l.as_task_bins IN ('Overtime 1.5', 'Overtime 2.0'), 'Total Overtime', l.as_task_bins) = f.as_task_bins
)
SELECT year_month, station, department, as_task_bins, month_forecast,
  sum(work_detail_hours)::DECIMAL(28, 6) AS month_hours,
  min(work_summary_work_date) FILTER (so_far > month_forecast) AS first_over_date
FROM running
GROUP BY year_month, station, department, as_task_bins, month_forecast
HAVING sum(work_detail_hours) > month_forecast
