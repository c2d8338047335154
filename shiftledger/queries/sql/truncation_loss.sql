-- Logged hours split into those reported, truncated away and wiped out by nulls.
SELECT year_month, station, department, sum(logged)::DECIMAL(28, 6) AS logged_hours,
  sum(if(is_whole, trunc(logged), 0))::BIGINT AS reported_hours, count(*) FILTER (NOT is_whole) AS null_cells,
  sum(if(is_whole, 0, logged))::DECIMAL(28, 6) AS lost_to_nulls,
  sum(if(is_whole, logged - trunc(logged), 0))::DECIMAL(28, 6) AS lost_to_truncation
FROM (
  SELECT strftime(work_summary_work_date, '%Y-%m') AS year_month, station, department,
    coalesce(sum(work_detail_hours), 0)::DECIMAL(28, 6) AS logged, count(work_detail_hours) = count(*) AS is_whole
  FROM classified_timecards
  GROUP BY work_summary_work_date, as_task_bins, broad_cat, station, department
)
GROUP BY ALL
