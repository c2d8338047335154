-- The merge with no limit on the number of files.
SELECT *, NULL::VARCHAR AS source_file FROM timecard_history
UNION ALL
SELECT * EXCLUDE (priority) FROM unstored_export_lines
