-- The cleaned lines of all eligible files, with their file's date and priority.
SELECT l.*, f.file_date, f.priority
FROM clean_timecards l
JOIN ranked_exports f USING (file_path)
