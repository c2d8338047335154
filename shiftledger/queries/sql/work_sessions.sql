-- Each employee's continuous duty periods.
WITH spans AS (
  SELECT employee_id, work_detail_start_time AS starts, work_detail_end_time AS ends, work_detail_hours
  FROM worked_lines
  WHERE employee_id IS NOT NULL AND ends > starts AND ends <= starts + INTERVAL 24 HOURS
), marked AS (
  SELECT *, starts > INTERVAL 120 MINUTES + max(ends) OVER (
    PARTITION BY employee_id ORDER BY starts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) AS opens
  FROM spans
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY employee_id ORDER BY starts) AS session_no FROM marked
)
SELECT employee_id, min(starts) AS session_start, max(ends) AS session_end, count(*) AS line_count,
  coalesce(sum(work_detail_hours), 0)::DECIMAL(28, 6) AS hours
FROM numbered
GROUP BY employee_id, session_no
