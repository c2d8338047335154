-- The cells of all forecast sheets.
SELECT * FROM hours_forecast_long
UNION ALL
SELECT * FROM overtime_forecast_long
