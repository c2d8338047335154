-- Lines and hours per month by the step of classification that drops them.
SELECT *, line_count / sum(line_count) OVER (PARTITION BY year_month) AS line_share
FROM (
  SELECT strftime(work_summary_work_date, '%Y-%m') AS year_month,
    CASE
      WHEN NOT has_code THEN 'unknown_code' WHEN NOT has_bin THEN 'no_bin' WHEN NOT has_station THEN 'no_station'
      WHEN NOT has_department THEN 'no_department' ELSE 'reported'
    END AS fate,
    count(*) AS line_count, coalesce(sum(work_detail_hours), 0)::DECIMAL(28, 6) AS hours
  FROM matched_lines
  GROUP BY ALL
)
