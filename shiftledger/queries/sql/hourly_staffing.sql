-- Minutes worked and people present per team and clock hour.
SELECT station, department, hour_start,
  sum(epoch_us(least(ends, hour_start + INTERVAL 1 HOUR)) - epoch_us(greatest(starts, hour_start))) / 60e6
    AS staff_minutes,
  count(DISTINCT employee_id) AS headcount
FROM (SELECT *, unnest(range(date_trunc('hour', starts), ends, INTERVAL 1 HOUR)) AS hour_start FROM duty_lines)
GROUP BY ALL
