-- Employee-days that only exports older than the latest 45 hold.
SELECT employee_id, work_summary_work_date, source_file, count(*) AS line_count,
  coalesce(sum(work_detail_hours), 0)::DECIMAL(28, 6) AS hours
FROM unstored_export_lines
WHERE priority > 45 AND employee_id IS NOT NULL AND work_summary_work_date IS NOT NULL
GROUP BY ALL
