-- Monthly actuals in twelve month columns.
SELECT * FROM (
  SELECT year(work_summary_work_date)::INTEGER AS work_year, station, department, as_task_bins,
    'hours_' || lower(strftime(work_summary_work_date, '%b')) AS heading, actual_hours
  FROM total_overtime
  WHERE work_summary_work_date IS NOT NULL
)
PIVOT (
  sum(actual_hours)::BIGINT FOR heading IN (
    'hours_jan', 'hours_feb', 'hours_mar', 'hours_apr', 'hours_may', 'hours_jun',
    'hours_jul', 'hours_aug', 'hours_sep', 'hours_oct', 'hours_nov', 'hours_dec'
  )
)
