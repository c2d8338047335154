-- Each employee's runs of days with one cost centre and title.
WITH assigned AS (
  SELECT employee_id, work_summary_work_date AS worked_on, dept, job_desc
  FROM timecard_history
  WHERE employee_id IS NOT NULL AND worked_on IS NOT NULL AND dept IS NOT NULL AND job_desc IS NOT NULL
  GROUP BY employee_id, worked_on, dept, job_desc
  QUALIFY row_number() OVER (PARTITION BY employee_id, worked_on ORDER BY count(*) DESC, dept, job_desc) = 1
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY worked_on)
    - row_number() OVER (PARTITION BY employee_id, dept, job_desc ORDER BY worked_on) AS run
  FROM assigned
)
SELECT employee_id, (row_number() OVER career)::INTEGER AS spell_no, dept, job_desc, min(worked_on) AS first_date,
  max(worked_on) AS last_date, count(*) AS day_count, lead(min(worked_on)) OVER career AS next_date
FROM runs
GROUP BY employee_id, dept, job_desc, run
WINDOW career AS (PARTITION BY employee_id ORDER BY min(worked_on))
