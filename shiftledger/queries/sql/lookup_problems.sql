-- Lookup keys that are repeated, null or lead nowhere.
WITH entries (lookup, key_1, key_2, has_null, has_target) AS (
  SELECT 'time_codes', hour_type_name, time_code_name, hour_type_name IS NULL OR time_code_name IS NULL,
    EXISTS (SELECT 1 FROM hour_bins b WHERE b.bin_key IS NOT DISTINCT FROM c.as_code_key)
  FROM time_codes c
  UNION ALL
  SELECT 'hour_bins', bin_key, NULL, bin_key IS NULL, as_categories IS NOT NULL FROM hour_bins
  UNION ALL
  SELECT 'stations', dept_name::VARCHAR, NULL, dept_name IS NULL, station IS NOT NULL FROM stations
)
SELECT lookup, 'repeated_key' AS problem, key_1, key_2, count(*) AS row_count
FROM entries GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT lookup, 'null_key', key_1, key_2, count(*) FROM entries WHERE has_null GROUP BY ALL
UNION ALL
SELECT lookup, 'no_target', key_1, key_2, count(*) FROM entries WHERE NOT has_target GROUP BY ALL
