-- The daily report: its finished cells with the run date and the station's departures.
SELECT c.*, DATE '2025-02-15' AS date_data, dep_flights_per_day
FROM captioned_cells c
LEFT JOIN daily_departures d
  ON c.work_summary_work_date = d.work_summary_work_date AND c.station IS NOT DISTINCT FROM d.station
