-- Cost centres with the lowest one that they are linked to through shared staff.
WITH RECURSIVE postings AS (
  SELECT DISTINCT employee_id, dept FROM timecard_history WHERE dept IS NOT NULL
), homes AS (
  SELECT DISTINCT dept, min(dept) OVER (PARTITION BY employee_id) AS home FROM postings WHERE employee_id IS NOT NULL
), links (here, there) AS (
  SELECT dept, home FROM homes UNION SELECT home, dept FROM homes
), reachable (dept, other) AS (
  SELECT dept, dept FROM postings
  UNION
  SELECT dept, there FROM reachable JOIN links ON other = here
), pooled AS (
  SELECT dept, min(other) AS pool_id, count(*) AS pool_depts FROM reachable GROUP BY dept
), staff AS (
  SELECT pool_id, count(DISTINCT employee_id) AS pool_employees FROM pooled JOIN postings USING (dept) GROUP BY pool_id
)
SELECT dept, pool_id, pool_depts, pool_employees FROM pooled JOIN staff USING (pool_id)
