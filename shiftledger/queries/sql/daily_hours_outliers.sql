-- Daily actuals over five median absolute deviations from their weekday's median.
WITH centred AS (
  SELECT * EXCLUDE (year_month), median(actual_hours) OVER (
    PARTITION BY station, department, as_task_bins, broad_cat, isodow(work_summary_work_date)
  ) AS median_hours
  FROM daily_actuals
  WHERE work_summary_work_date IS NOT NULL AND actual_hours IS NOT NULL
), spread AS (
  SELECT *, median(abs(actual_hours - median_hours)) OVER (
    PARTITION BY station, department, as_task_bins, broad_cat, isodow(work_summary_work_date)
  ) AS mad_hours
  FROM centred
)
SELECT *, (actual_hours - median_hours) / greatest(mad_hours, 1) AS score FROM spread WHERE abs(score) > 5
