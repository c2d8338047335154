-- Every report cell with 0 in its gaps; training cells show their rate also without actuals.
SELECT * EXCLUDE (actual_hours, has_actuals, rate), coalesce(actual_hours, 0) AS actual_hours,
  coalesce(CASE WHEN has_actuals OR as_task_bins = 'Training' THEN rate END, 0) AS forecast_hours
FROM report_cells
