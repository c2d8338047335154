-- Employee-days by how many days they took to reach an export.
SELECT lag_days, count(*) AS employee_days,
  sum(count(*)) OVER (ORDER BY lag_days) / sum(count(*)) OVER () AS cumulative_share
FROM (
  SELECT (min(file_date) - work_summary_work_date)::INTEGER AS lag_days
  FROM ranked_lines
  WHERE file_date IS NOT NULL AND employee_id IS NOT NULL
    AND work_summary_work_date >= (SELECT min(file_date) FROM ranked_exports)
  GROUP BY employee_id, work_summary_work_date
)
GROUP BY lag_days
