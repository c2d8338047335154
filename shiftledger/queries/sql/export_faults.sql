-- Export lines with each of their faults.
SELECT line_id, unnest(list_filter([
    if(employee_id IS NULL, 'no_employee', NULL),
    if(work_summary_work_date IS NULL, 'no_work_date', NULL),
    if(work_detail_hours IS NULL, 'no_hours', NULL),
    if(work_summary_start_time IS NULL OR work_summary_end_time IS NULL
      OR work_detail_start_time IS NULL OR work_detail_end_time IS NULL, 'no_time', NULL),
    if(work_detail_end_time < work_detail_start_time, 'end_before_start', NULL),
    if(NOT EXISTS (
      SELECT 1 FROM time_codes c
      WHERE c.hour_type_name IS NOT DISTINCT FROM l.hour_type_name
        AND c.time_code_name IS NOT DISTINCT FROM l.time_code_name
    ), 'unknown_code', NULL),
    if(NOT EXISTS (SELECT 1 FROM stations s WHERE s.dept_name IS NOT DISTINCT FROM l.dept), 'unknown_dept', NULL)
  ], lambda found: found IS NOT NULL)) AS fault, file_path
FROM clean_timecards l
