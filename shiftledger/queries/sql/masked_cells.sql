-- Report cells without a forecast in the bins that nobody plans.
SELECT * REPLACE (
  CASE
    WHEN as_task_bins IN (
      'All Other', 'Holiday Not Worked', 'Holiday Worked', 'Overtime 1.5', 'Overtime 2.0',
      'Trainers', 'Coaches', 'Schedulers'
    ) THEN NULL
    ELSE forecast_hours
  END AS forecast_hours
)
FROM cells_with_training_forecast
