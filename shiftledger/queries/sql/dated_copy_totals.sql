-- Monthly totals of the history under each of two run stamps.
SELECT unnest(['20250214', '20250215']) AS run_stamp, *
FROM (
  SELECT strftime(work_summary_work_date, '%Y-%m') AS year_month, count(*) AS line_count,
    coalesce(sum(work_detail_hours), 0)::DECIMAL(28, 6) AS hours
  FROM timecard_history
  GROUP BY ALL
)
