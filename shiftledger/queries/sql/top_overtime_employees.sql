-- The ten employees with the most overtime per station and month.
WITH people AS (
  SELECT strftime(work_summary_work_date, '%Y-%m') AS year_month, station, employee_id,
    sum(work_detail_hours)::DECIMAL(28, 6) AS overtime_hours
  FROM classified_timecards
  WHERE as_task_bins IN ('Overtime 1.5', 'Overtime 2.0')
    AND employee_id IS NOT NULL AND work_summary_work_date IS NOT NULL
  GROUP BY ALL
)
SELECT year_month, station,
  row_number() OVER (PARTITION BY year_month, station ORDER BY overtime_hours DESC, employee_id)::INTEGER AS rank_no,
  employee_id, overtime_hours,
  overtime_hours::DOUBLE / sum(overtime_hours) OVER (PARTITION BY year_month, station)::DOUBLE AS station_share
FROM people
WHERE overtime_hours > 0
QUALIFY rank_no <= 10
