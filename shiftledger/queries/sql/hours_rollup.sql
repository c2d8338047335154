-- Lines, hours and headcount at every depth of the drill-down.
SELECT (5 - bit_count(grouping(year_month, station, department, broad_cat, as_task_bins)))::INTEGER AS depth,
  year_month, station, department, broad_cat, as_task_bins, count(*) AS line_count,
  coalesce(sum(work_detail_hours), 0)::DECIMAL(28, 6) AS hours, count(DISTINCT employee_id) AS employees
FROM (SELECT *, strftime(work_summary_work_date, '%Y-%m') AS year_month FROM classified_timecards)
GROUP BY ROLLUP (year_month, station, department, broad_cat, as_task_bins)
HAVING count(*) > 0
