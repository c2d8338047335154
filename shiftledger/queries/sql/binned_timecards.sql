-- History lines with the bin that their codes lead to.
SELECT h.*, b.as_categories AS as_task_bins, b.broad_cat
FROM timecard_history h
JOIN time_codes c
  ON h.hour_type_name IS NOT DISTINCT FROM c.hour_type_name AND h.time_code_name IS NOT DISTINCT FROM c.time_code_name
JOIN hour_bins b ON c.as_code_key IS NOT DISTINCT FROM b.bin_key
WHERE b.as_categories IS NOT NULL
