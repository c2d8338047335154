-- Each history line once, with the steps of classification that it passes.
SELECT *,
  EXISTS (
    SELECT 1 FROM time_codes c
    WHERE c.hour_type_name IS NOT DISTINCT FROM h.hour_type_name
      AND c.time_code_name IS NOT DISTINCT FROM h.time_code_name
  ) AS has_code,
  EXISTS (
    SELECT 1 FROM time_codes c JOIN hour_bins b ON c.as_code_key IS NOT DISTINCT FROM b.bin_key
    WHERE b.as_categories IS NOT NULL AND c.hour_type_name IS NOT DISTINCT FROM h.hour_type_name
      AND c.time_code_name IS NOT DISTINCT FROM h.time_code_name
  ) AS has_bin,
  EXISTS (SELECT 1 FROM stations s WHERE s.dept_name IS NOT DISTINCT FROM h.dept) AS has_station,
  EXISTS (SELECT 1 FROM title_departments t WHERE t.job_desc = h.job_desc) AS has_department
FROM timecard_history h
