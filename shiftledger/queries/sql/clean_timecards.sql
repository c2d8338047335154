-- Export lines with their dates, times and numbers typed.
WITH trimmed AS (
  SELECT line_id, file_path, dept,
    nullif(nullif(trim(COLUMNS(* EXCLUDE (line_id, file_path, dept)), ' ' || chr(9)), ''), 'NA')
  FROM timecard_exports
), squished AS (
  SELECT line_id, trim(regexp_replace(COLUMNS('_(date|time)$'), '[\s\pZ\x0b\x85]+', ' ', 'g'))
  FROM trimmed
), parsed AS (
  SELECT line_id,
    try_strptime(
      regexp_extract(regexp_replace(trim(work_summary_work_date[:11]), '/(\d\d)$', '/20\1'), '^.*\D\d{4}$'),
      ['%b %d %Y', '%m/%d/%Y', '%m-%d-%Y']
    )::DATE AS work_date,
    try_strptime(
      regexp_replace(
        regexp_extract(regexp_replace(COLUMNS('_time$'), '/(\d\d) ', '/20\1 '), '(?i)^.*\D\d{4} \d\d?:\d\d( ?[ap]m)?$'),
        '(?i) ([ap]m)$', '\1'
      ),
      ['%b %d %Y %I:%M%p', '%m/%d/%Y %I:%M%p', '%m-%d-%Y %I:%M%p', '%b %d %Y %H:%M', '%m/%d/%Y %H:%M', '%m-%d-%Y %H:%M']
    )
  FROM squished
)
SELECT line_id, file_path, employee_id, work_date AS work_summary_work_date, strftime(work_date, '%Y-%m') AS year_month,
  p.work_summary_start_time, p.work_summary_end_time, p.work_detail_start_time, p.work_detail_end_time,
  TRY_CAST(regexp_extract(work_detail_hours, '^[+-]?\d+(\.\d+)?$') AS DECIMAL(18, 6)) AS work_detail_hours,
  hour_type_name, time_code_name, dept, job_desc,
  TRY_CAST(regexp_extract(project_code, '^[+-]?0*\d{1,308}(\.\d+)?$') AS DOUBLE) AS project_code
FROM trimmed
JOIN parsed p USING (line_id)
