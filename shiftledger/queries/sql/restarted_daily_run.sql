-- Control totals of the five stages of a daily run that took two attempts.
SELECT 'merge' AS stage, 1 AS stage_no, 1 AS attempt, count(*) AS row_count,
  coalesce(sum(work_detail_hours), 0)::DECIMAL(28, 6) AS total
FROM merged_timecards
UNION ALL
SELECT 'forecast', 2, 1, count(*), coalesce(sum(forecast_hours), 0)::DECIMAL(28, 6) FROM daily_forecast
UNION ALL
SELECT 'actuals', 3, 1, count(*), coalesce(sum(actual_hours), 0)::DECIMAL(28, 6) FROM current_actuals
UNION ALL
SELECT 'departures', 4, 2, count(*), coalesce(sum(dep_flights_per_day), 0)::DECIMAL(28, 6) FROM daily_departures
UNION ALL
SELECT 'report', 5, 2, count(*), coalesce(sum(actual_hours), 0)::DECIMAL(28, 6) FROM daily_report
