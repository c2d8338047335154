-- Whole hours per day, bin, station and workgroup.
SELECT work_summary_work_date, as_task_bins, broad_cat, station, workgroup,
  CASE WHEN count(work_detail_hours) = count(*) THEN trunc(sum(work_detail_hours))::BIGINT END AS hours
FROM stationed_timecards
WHERE time_code_name <> 'CHIEF'
GROUP BY ALL
