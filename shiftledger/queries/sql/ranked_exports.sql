-- All eligible export files, best first.
SELECT file_path, file_date, row_number() OVER (ORDER BY file_date DESC NULLS LAST, file_path)::INTEGER AS priority,
  line_count
FROM archive_files
WHERE eligible
