-- The history with what a trip through CSV changes.
WITH tidied AS (
  SELECT work_summary_work_date, work_detail_hours, dept, project_code, date_trunc('second', COLUMNS('_time$')),
    nullif(nullif(trim(COLUMNS('employee_id|year_month|_name$|job_desc'), ' ' || chr(9)), ''), 'NA')
  FROM timecard_history
)
SELECT employee_id, work_summary_work_date, year_month, COLUMNS('_time$'), work_detail_hours,
  hour_type_name, time_code_name, dept, job_desc, project_code
FROM tidied
