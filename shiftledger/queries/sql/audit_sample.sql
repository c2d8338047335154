-- The twenty employee-days with the lowest tickets per station and month.
WITH units AS (
  SELECT station, strftime(work_summary_work_date, '%Y-%m') AS year_month, employee_id, work_summary_work_date,
    sha256('audit|' || employee_id || '|' || work_summary_work_date) AS ticket,
    coalesce(sum(work_detail_hours), 0)::DECIMAL(28, 6) AS hours
  FROM classified_timecards
  WHERE employee_id IS NOT NULL AND work_summary_work_date IS NOT NULL
  GROUP BY ALL
)
SELECT *, greatest(count(*) OVER (PARTITION BY station, year_month) / 20, 1) AS weight
FROM units
QUALIFY row_number() OVER (PARTITION BY station, year_month ORDER BY ticket) <= 20
