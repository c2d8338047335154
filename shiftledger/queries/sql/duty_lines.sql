-- Classified worked lines of a plausible length.
SELECT station, department, employee_id, work_detail_start_time AS starts, work_detail_end_time AS ends
FROM classified_timecards
WHERE broad_cat = 'Worked Hours' AND ends > starts AND ends <= starts + INTERVAL 24 HOURS
