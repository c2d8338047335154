-- History lines with the department of their job title.
SELECT h.*, department
FROM timecard_history h
JOIN title_departments USING (job_desc)
