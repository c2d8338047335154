-- Worked hours per departure for each month and team, and for the network.
WITH teams AS (
  SELECT strftime(work_summary_work_date, '%Y-%m') AS year_month, station, department,
    coalesce(sum(work_detail_hours), 0)::DECIMAL(28, 6) AS worked_hours
  FROM classified_timecards
  WHERE broad_cat = 'Worked Hours' AND work_summary_work_date IS NOT NULL AND station IS NOT NULL
  GROUP BY ALL
), flown AS (
  SELECT *, (
    SELECT count(*) FROM station_legs l
    WHERE l.departing_city = t.station AND strftime(l.flight_date, '%Y-%m') = t.year_month
  ) AS departures
  FROM teams t
)
SELECT *, worked_hours::DOUBLE / nullif(departures, 0) AS hours_per_departure,
  (sum(worked_hours) FILTER (departures > 0) OVER network)::DOUBLE / nullif(sum(departures) OVER network, 0)
    AS network_hours_per_departure
FROM flown
WINDOW network AS (PARTITION BY year_month, department)
