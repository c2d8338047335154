-- Each month's hours and year to date beside the same a year earlier.
WITH totals AS (
  SELECT year_month, year(work_summary_work_date) AS y, month(work_summary_work_date) AS m,
    station, department, as_task_bins, coalesce(sum(actual_hours), 0)::BIGINT AS hours
  FROM total_overtime
  WHERE work_summary_work_date IS NOT NULL
  GROUP BY ALL
), compared AS (
  SELECT t.year_month, t.station, t.department, t.as_task_bins, t.hours,
    sum(if(o.y = t.y AND o.m <= t.m, o.hours, 0))::BIGINT AS ytd_hours,
    sum(if(o.y = t.y - 1 AND o.m = t.m, o.hours, 0))::BIGINT AS prior_hours,
    sum(if(o.y = t.y - 1 AND o.m <= t.m, o.hours, 0))::BIGINT AS prior_ytd_hours
  FROM totals t
  JOIN totals o
    ON t.station IS NOT DISTINCT FROM o.station AND t.department = o.department AND t.as_task_bins = o.as_task_bins
  GROUP BY ALL
)
SELECT *, (hours - prior_hours) / nullif(prior_hours, 0) AS change_ratio FROM compared
