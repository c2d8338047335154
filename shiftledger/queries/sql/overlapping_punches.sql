-- Employee-days with overlapping lines, found by counting the open lines between each punch and the next.
WITH spans AS (
  SELECT employee_id, work_summary_work_date, date_trunc('minute', work_detail_start_time) AS starts,
    date_trunc('minute', work_detail_end_time) AS ends
  FROM worked_lines
  WHERE employee_id IS NOT NULL AND work_summary_work_date IS NOT NULL
), punches AS (
  SELECT *, unnest([starts, ends]) AS punch, unnest([1, -1]) AS opened FROM spans WHERE ends > starts
), stretches AS (
  SELECT *, sum(opened) OVER so_far AS open_lines, date_diff('minute', punch, lead(punch) OVER so_far) AS minutes
  FROM punches
  WINDOW so_far AS (PARTITION BY employee_id, work_summary_work_date ORDER BY punch)
), days AS (
  SELECT employee_id, work_summary_work_date, count(*) FILTER (opened = 1) AS line_count,
    sum(minutes * open_lines)::BIGINT AS clocked_minutes,
    (sum(minutes) FILTER (open_lines > 0))::BIGINT AS covered_minutes
  FROM stretches
  GROUP BY ALL
)
SELECT *, clocked_minutes - covered_minutes AS overlap_minutes FROM days WHERE clocked_minutes > covered_minutes
