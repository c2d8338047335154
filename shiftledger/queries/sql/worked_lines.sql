-- History lines whose codes mean time on the job, each once.
SELECT * FROM timecard_history h
WHERE EXISTS (
  SELECT 1
  FROM time_codes c
  JOIN hour_bins b ON c.as_code_key IS NOT DISTINCT FROM b.bin_key
  WHERE b.broad_cat = 'Worked Hours' AND b.as_categories IS NOT NULL
    AND h.hour_type_name IS NOT DISTINCT FROM c.hour_type_name
    AND h.time_code_name IS NOT DISTINCT FROM c.time_code_name
)
