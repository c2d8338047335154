-- Report cells under the short bin names.
SELECT * REPLACE (
  CASE as_task_bins
    WHEN 'Regular Hours' THEN 'Regular' WHEN 'Overtime 1.5' THEN 'OT 1.5' WHEN 'Overtime 2.0' THEN 'OT 2.0'
    WHEN 'Total Overtime' THEN 'Total OT' WHEN 'Sick Leave' THEN 'Sick' ELSE as_task_bins
  END AS as_task_bins
)
FROM masked_cells
