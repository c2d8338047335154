-- Every text found in a forecast cell, with the hours it is read as.
SELECT raw_value, monthly_hours, count(*) AS cell_count
FROM forecast_cells
GROUP BY ALL
