-- Each team's opening and closing headcount per month, with the joiners, transfers and leavers between them.
WITH counted AS (
  SELECT employee_id, date_trunc('month', work_summary_work_date)::DATE AS month, station, department, count(*) AS n
  FROM classified_timecards
  WHERE employee_id IS NOT NULL AND work_summary_work_date IS NOT NULL
  GROUP BY ALL
), busiest AS (
  SELECT * FROM counted
  QUALIFY row_number() OVER (PARTITION BY employee_id, month ORDER BY n DESC, station NULLS LAST, department) = 1
), employed AS (
  SELECT employee_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
  FROM busiest GROUP BY employee_id
), homes AS (
  SELECT e.employee_id, e.month, b.station, b.department
  FROM employed e ASOF JOIN busiest b ON e.employee_id = b.employee_id AND e.month >= b.month
), earlier AS (
  SELECT * REPLACE ((month + INTERVAL 1 MONTH)::DATE AS month) FROM homes
), sides AS (
  SELECT h.*, true AS closes, o.employee_id IS NULL AS alone,
    o.station IS DISTINCT FROM h.station OR o.department IS DISTINCT FROM h.department AS moved
  FROM homes h LEFT JOIN earlier o ON h.employee_id = o.employee_id AND h.month = o.month
  UNION ALL
  SELECT h.*, false, o.employee_id IS NULL,
    o.station IS DISTINCT FROM h.station OR o.department IS DISTINCT FROM h.department
  FROM earlier h LEFT JOIN homes o ON h.employee_id = o.employee_id AND h.month = o.month
)
SELECT strftime(month, '%Y-%m') AS year_month, station, department,
  count(*) FILTER (NOT closes) AS opening,
  count(*) FILTER (closes AND alone) AS joiners,
  count(*) FILTER (closes AND moved AND NOT alone) AS transfers_in,
  count(*) FILTER (NOT closes AND moved AND NOT alone) AS transfers_out,
  count(*) FILTER (NOT closes AND alone) AS leavers,
  count(*) FILTER (closes) AS closing
FROM sides
WHERE month <= (SELECT max(month) FROM counted)
GROUP BY ALL
