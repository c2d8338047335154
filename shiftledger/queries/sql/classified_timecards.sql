-- History lines with their bin, category, station, workgroup and department.
SELECT employee_id, work_summary_work_date, work_detail_start_time, work_detail_end_time, work_detail_hours,
  hour_type_name, time_code_name, dept, job_desc, as_task_bins, broad_cat, station, workgroup, department
FROM stationed_timecards
JOIN title_departments USING (job_desc)
