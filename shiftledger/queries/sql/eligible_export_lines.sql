-- The raw lines of the eligible export files.
SELECT * FROM timecard_exports SEMI JOIN ranked_exports USING (file_path)
