-- What each station's workbook of daily actuals has to hold.
SELECT station, count(*) AS data_rows, count(*) - count(actual_hours) AS null_rows,
  coalesce(sum(actual_hours), 0)::BIGINT AS actual_hours,
  min(work_summary_work_date) AS first_date, max(work_summary_work_date) AS last_date
FROM daily_actuals
GROUP BY station
