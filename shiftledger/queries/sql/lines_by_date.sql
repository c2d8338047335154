-- Export lines numbered by work date and then by arrival.
SELECT line_id, row_number() OVER (ORDER BY work_summary_work_date NULLS LAST, line_id) AS sort_no,
  work_summary_work_date, employee_id, work_detail_hours
FROM clean_timecards
