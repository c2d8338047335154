-- Binned lines with the station and workgroup of their cost centre.
SELECT l.*, s.station, s.workgroup
FROM binned_timecards l
JOIN stations s ON l.dept IS NOT DISTINCT FROM s.dept_name
