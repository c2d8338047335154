-- The rows of the overtime forecasts with the department of their job.
SELECT station, job_desc, job_key,
  CASE
    WHEN job_key IS NULL THEN NULL
    WHEN job_key = 'QHNK700200R6P' THEN 'GS'
    WHEN contains(job_desc, 'Line') THEN 'LINE SERVICEMAN'
    WHEN contains(job_desc, 'Weight') THEN 'WEIGHT'
    WHEN regexp_matches(job_desc, 'CSR|Customer|Agent/Specialist') THEN 'GS'
    WHEN contains(job_desc, 'Cleaner') THEN 'CLEANER'
    WHEN contains(job_desc, 'Ramp') THEN 'RAMP'
  END AS department
FROM (SELECT * FROM overtime_forecast_2024 UNION ALL BY NAME SELECT * FROM overtime_forecast_2025)
