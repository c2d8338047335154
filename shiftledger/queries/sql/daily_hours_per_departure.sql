-- Worked hours per departure for each day and station.
WITH worked AS (
  SELECT work_summary_work_date, station, sum(work_detail_hours) AS total
  FROM classified_timecards
  WHERE broad_cat = 'Worked Hours'
  GROUP BY ALL
)
SELECT work_summary_work_date, station, coalesce(total, 0)::DECIMAL(28, 6) AS worked_hours,
  coalesce(dep_flights_per_day, 0) AS departures, worked_hours::DOUBLE / dep_flights_per_day AS hours_per_departure
FROM worked
FULL JOIN daily_departures USING (work_summary_work_date, station)
WHERE work_summary_work_date IS NOT NULL AND station IS NOT NULL
