-- Whole hours of the history per day, bin, station and department.
SELECT work_summary_work_date, strftime(work_summary_work_date, '%Y-%m') AS year_month,
  as_task_bins, broad_cat, station, department,
  CASE WHEN count(work_detail_hours) = count(*) THEN trunc(sum(work_detail_hours))::BIGINT END AS actual_hours
FROM classified_timecards
GROUP BY ALL
