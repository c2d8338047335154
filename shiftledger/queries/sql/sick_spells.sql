-- Each employee's runs of sick days.
WITH recorded AS (
  SELECT employee_id, work_summary_work_date AS worked_on,
    coalesce(sum(work_detail_hours) FILTER (as_task_bins = 'Sick Leave'), 0) AS sick
  FROM classified_timecards
  WHERE employee_id IS NOT NULL AND worked_on IS NOT NULL
  GROUP BY ALL
), with_return AS (
  SELECT *, min(worked_on) FILTER (sick <= 0) OVER (PARTITION BY employee_id ORDER BY worked_on DESC) AS return_date
  FROM recorded
)
SELECT employee_id, min(worked_on) AS first_date, max(worked_on) AS last_date, count(*) AS sick_days,
  sum(sick)::DECIMAL(28, 6) AS sick_hours, return_date
FROM with_return
WHERE sick > 0
GROUP BY ALL
