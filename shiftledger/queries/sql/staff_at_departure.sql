-- The people on the clock at each scheduled departure.
WITH departures AS (
  SELECT departing_city AS station,
    sched_departure_date + try_strptime(lpad(replace(sched_departure_time_raw, ':', ''), 4, '0'), '%H%M')::TIME
      AS departure_time,
    count(*) AS legs
  FROM station_legs
  WHERE regexp_full_match(sched_departure_time_raw, '\d\d?:?\d\d')
  GROUP BY ALL
)
SELECT d.station, departure_time, legs, count(DISTINCT employee_id) AS all_staff,
  count(DISTINCT employee_id) FILTER (department = 'RAMP') AS ramp_staff
FROM departures d
LEFT JOIN duty_lines l ON d.station = l.station AND starts <= departure_time AND departure_time < ends
WHERE d.station IS NOT NULL AND departure_time IS NOT NULL
GROUP BY ALL
