-- Flight legs per day and station.
SELECT flight_date AS work_summary_work_date, departing_city AS station, count(*) AS dep_flights_per_day
FROM station_legs
GROUP BY ALL
