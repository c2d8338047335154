-- The cells that differ between the runs of two dates.
WITH keyed AS (
  SELECT run, struct_pack(work_summary_work_date, as_task_bins, broad_cat, station, department) AS cell, actual_hours
  FROM merged_actuals
)
SELECT unnest(coalesce(o.cell, n.cell)),
  CASE WHEN o.run IS NULL THEN 'insert' WHEN n.run IS NULL THEN 'delete' ELSE 'update' END AS change_type,
  o.actual_hours AS old_hours, n.actual_hours AS new_hours
FROM (SELECT * FROM keyed WHERE run = '2025-02-08') o
FULL JOIN (SELECT * FROM keyed WHERE run = '2025-02-15') n ON o.cell IS NOT DISTINCT FROM n.cell
WHERE o.run IS NULL OR n.run IS NULL OR o.actual_hours IS DISTINCT FROM n.actual_hours
