-- Every file of the export archive with the date in its name and whether it may be loaded.
SELECT file_path, try_strptime(regexp_extract(file_path, '_(\d{8})\.csv$', 1), '%Y%m%d')::DATE AS file_date,
  file_path LIKE '%.csv' AND file_path NOT LIKE '%Fake Data.csv'
    AND file_path NOT LIKE '%EOM Archive%' AND file_path NOT LIKE '%/2022/%' AS eligible,
  count(*) AS line_count
FROM timecard_exports
GROUP BY file_path
