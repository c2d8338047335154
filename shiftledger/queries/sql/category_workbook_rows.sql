-- The number of month-to-date rows of each broad category and station.
SELECT broad_cat, station, count(*) AS data_rows
FROM month_to_date_report
GROUP BY ALL
