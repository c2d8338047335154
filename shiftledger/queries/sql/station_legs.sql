-- The distinct flight legs that leave a listed station.
SELECT DISTINCT * EXCLUDE (crew_position, crew_id)
FROM captain_records r
WHERE EXISTS (SELECT 1 FROM stations s WHERE s.station IS NOT DISTINCT FROM r.departing_city)
