-- The captains' flight records after the cut-off.
SELECT * FROM flight_history WHERE flight_date > DATE '2022-12-31' AND crew_position = 'CA'
