-- The files of the share with their kind, date and size.
SELECT file_path, string_split(file_path, '/')[-1] AS file_name,
  CASE
    WHEN file_path IN ('month_end/final/' || file_name, 'month_end/final/archive/' || file_name)
      AND file_name LIKE '%.xlsx' AND file_name NOT LIKE '~%' THEN 'workbook'
    WHEN file_path LIKE 'drops/%.csv' AND file_path NOT LIKE '%Fake Data.csv'
      AND file_path NOT LIKE '%EOM Archive%' AND file_path NOT LIKE '%/2022/%' THEN 'export'
    ELSE 'skipped'
  END AS kind,
  try_strptime(regexp_extract(file_path, '_(\d{8})\.csv$', 1), '%Y%m%d')::DATE AS file_date,
  octet_length(file_bytes) AS size_bytes
FROM share_files
