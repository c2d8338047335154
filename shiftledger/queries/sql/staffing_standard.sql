-- Each team's least-squares fit of daily hours on departures.
WITH observations AS (
  SELECT station, department, work_summary_work_date, dep_flights_per_day AS x, sum(work_detail_hours)::DOUBLE AS y
  FROM classified_timecards
  JOIN daily_departures USING (station, work_summary_work_date)
  WHERE broad_cat = 'Worked Hours' AND work_detail_hours IS NOT NULL
  GROUP BY ALL
), fitted AS (
  SELECT station, department, count(*) AS day_count,
    if(min(x) < max(x), regr_intercept(y, x), avg(y)) AS base_hours,
    if(min(x) < max(x), regr_slope(y, x), NULL) AS hours_per_departure,
    if(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
  FROM observations
  GROUP BY ALL
)
SELECT station, department, day_count,
  if(abs(base_hours) <= 1e-9, 0, base_hours) AS base_hours,
  if(abs(hours_per_departure) <= 1e-9, 0, hours_per_departure) AS hours_per_departure,
  if(abs(r_squared) <= 1e-9, 0, r_squared) AS r_squared
FROM fitted
