-- The captains' flight legs, numbered in key order.
SELECT row_number() OVER (
    ORDER BY flight_no, flight_date, departing_city, arrival_city, flight_leg_no, sched_departure_date,
      sched_departure_time_raw, sched_arrival_date, sched_arrival_time
  ) AS leg_id, *
FROM (
  SELECT * EXCLUDE (crew_position, crew_id), min(crew_id) AS crew_id, count(*) AS row_count
  FROM captain_records
  GROUP BY ALL
)
