-- The history plus the winning lines of the latest 45 exports.
SELECT *, NULL::VARCHAR AS source_file FROM timecard_history
UNION ALL
SELECT * EXCLUDE (priority) FROM unstored_export_lines WHERE priority <= 45
