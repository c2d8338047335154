-- Overtime as a share of the hours worked in the trailing 28 days.
SELECT DISTINCT station, department, work_summary_work_date,
  coalesce(sum(work_detail_hours) OVER recent, 0)::DECIMAL(28, 6) AS worked_hours,
  coalesce(sum(work_detail_hours) FILTER (as_task_bins IN ('Overtime 1.5', 'Overtime 2.0')) OVER recent, 0)
    ::DECIMAL(28, 6) AS overtime_hours,
  count(DISTINCT work_summary_work_date) OVER recent AS days_worked,
  CASE WHEN worked_hours > 0 THEN overtime_hours::DOUBLE / worked_hours::DOUBLE END AS overtime_share
FROM classified_timecards
WHERE broad_cat = 'Worked Hours' AND work_summary_work_date IS NOT NULL
WINDOW recent AS (
  PARTITION BY station, department ORDER BY work_summary_work_date
  RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW
)
