-- Each forecast cell with its status and the figures of its group.
SELECT *,
  CASE
    WHEN monthly_hours IS NOT NULL THEN 'used'
    WHEN coalesce(trim(raw_value, ' ' || chr(9)), '') = '' THEN 'blank'
    ELSE 'rejected'
  END AS cell_status,
  count(*) OVER peers AS group_cells,
  avg(monthly_hours) OVER peers AS group_mean,
  CASE WHEN count(monthly_hours) OVER peers = count(*) OVER peers THEN sum(monthly_hours) OVER peers END::BIGINT
    AS group_sum
FROM forecast_cells
WINDOW peers AS (PARTITION BY station, department, year_month, as_task_bins)
