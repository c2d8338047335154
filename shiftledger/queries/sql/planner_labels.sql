-- The rows of the hours forecasts with the department and bin that their labels stand for.
SELECT station, department AS department_label, category AS category_label,
  CASE department
    WHEN 'Wt/Bal' THEN 'WEIGHT' WHEN 'LS' THEN 'LINE SERVICEMAN' WHEN 'Cabin' THEN 'CLEANER'
    WHEN 'CSA' THEN 'GS' WHEN 'CSR' THEN 'GS' WHEN 'Ramp' THEN 'RAMP' ELSE department
  END AS department,
  CASE category
    WHEN 'Sick Hours' THEN 'Sick Leave' WHEN 'Total Hours' THEN 'Regular Hours' WHEN 'Cabin' THEN 'Cleaner'
    ELSE category
  END AS as_task_bins
FROM (SELECT * FROM hours_forecast_2024 UNION ALL BY NAME SELECT * FROM hours_forecast_2025)
