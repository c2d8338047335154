-- The actuals of the daily refresh with their overtime subtotal.
SELECT * EXCLUDE (run) FROM merged_actuals WHERE run = 'latest' AND as_task_bins <> 'Total Overtime'
UNION ALL
SELECT work_summary_work_date, year_month, 'Total Overtime', broad_cat, station, department,
  CASE WHEN count(actual_hours) = count(*) THEN sum(actual_hours)::BIGINT END
FROM merged_actuals
WHERE run = 'latest' AND as_task_bins IN ('Overtime 1.5', 'Overtime 2.0')
GROUP BY work_summary_work_date, year_month, broad_cat, station, department
