-- The hours forecasts with one row per month, under timecard labels.
WITH cells AS (
  SELECT station, department, category, strptime(heading, 'x%y_%b') AS first_day, raw_value
  FROM hours_forecast_2024 UNPIVOT INCLUDE NULLS (raw_value FOR heading IN (COLUMNS('^x24_')))
  UNION ALL
  SELECT station, department, category, strptime(heading, '%b_%y'), raw_value
  FROM hours_forecast_2025 UNPIVOT INCLUDE NULLS (raw_value FOR heading IN (COLUMNS('_25$')))
)
SELECT station, l.department, as_task_bins,
  strftime(first_day, '%Y-%m') AS year_month, day(last_day(first_day))::INTEGER AS days_in_month, raw_value,
  TRY_CAST(regexp_extract(replace(trim(raw_value, ' ' || chr(9)), ',', ''), '^[0-9]+$') AS INTEGER)::BIGINT
    AS monthly_hours
FROM cells c
JOIN (SELECT DISTINCT * EXCLUDE (station) FROM planner_labels) l
  ON c.department IS NOT DISTINCT FROM department_label AND c.category IS NOT DISTINCT FROM category_label
