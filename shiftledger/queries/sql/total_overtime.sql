-- The daily actuals with the subtotal of the overtime bins.
SELECT * FROM daily_actuals WHERE as_task_bins <> 'Total Overtime'
UNION ALL
SELECT work_summary_work_date, year_month, 'Total Overtime', broad_cat, station, department,
  CASE WHEN count(actual_hours) = count(*) THEN sum(actual_hours)::BIGINT END
FROM daily_actuals
WHERE as_task_bins IN ('Overtime 1.5', 'Overtime 2.0')
GROUP BY work_summary_work_date, year_month, broad_cat, station, department
