-- The job titles of the history and the exports that fit a rule, with their department.
SELECT * FROM (
  SELECT job_desc,
    CASE
      WHEN contains(job_desc, 'LINE SERVICEMAN') THEN 'LINE SERVICEMAN'
      WHEN contains(job_desc, 'WEIGHT') THEN 'WEIGHT'
      WHEN job_desc IN (
        'J9-AGENTSPECIALIST', 'Y61-CHIEF MAINLAND CSR', 'J3E2-CUSTOMER SVC CHIEF AGENT', 'J5E2-CUSTOMER SVC AGENT'
      ) THEN 'GS'
      WHEN contains(job_desc, 'CLEANER') THEN 'CLEANER'
      WHEN contains(job_desc, 'RAMP') THEN 'RAMP'
    END AS department
  FROM (SELECT job_desc FROM timecard_history UNION SELECT trim(job_desc, ' ' || chr(9)) FROM timecard_exports)
)
WHERE department IS NOT NULL
