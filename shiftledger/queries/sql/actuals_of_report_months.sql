-- The actuals of the merged timecards in the twelve rolling months.
SELECT * FROM current_actuals WHERE work_summary_work_date BETWEEN DATE '2024-03-01' AND DATE '2025-02-28'
