-- Every report cell with 0 in its gaps; only cells that have actuals show their rate.
SELECT * EXCLUDE (actual_hours, has_actuals, rate), coalesce(actual_hours, 0) AS actual_hours,
  coalesce(CASE WHEN has_actuals THEN rate END, 0) AS forecast_hours
FROM report_cells
