"""Plain-SQL statement of which reservations exceed a food's stock and which of them find
another portion that day, for DuckDB over the same tables."""

from mealflow.operators.repair_sql import STANDING_RESERVATIONS

SURPLUS_RESERVATIONS = f"""
WITH offer AS (
  SELECT id AS foodid, CAST(min(served_at) AS DATE) AS day, greatest(min(inventory), 0) AS stock
  FROM (SELECT DISTINCT * FROM foods) WHERE id IS NOT NULL
  GROUP BY id HAVING count(*) = 1 AND min(served_at) IS NOT NULL AND min(inventory) IS NOT NULL),
ranked AS (
  SELECT s.*, day, stock, row_number() OVER (PARTITION BY foodid ORDER BY reserved_at NULLS LAST, id, studentid NULLS LAST) AS place
  FROM ({STANDING_RESERVATIONS}) s JOIN offer USING (foodid) WHERE id IS NOT NULL),
portions AS (
  SELECT day, sum(greatest(stock - coalesce(reserved, 0), 0)) AS free
  FROM offer LEFT JOIN (SELECT foodid, count(*) AS reserved FROM ranked GROUP BY foodid) USING (foodid) GROUP BY day)
SELECT id, studentid, foodid, reserved_at,
       row_number() OVER (PARTITION BY day ORDER BY reserved_at NULLS LAST, id, studentid NULLS LAST, foodid) <= free AS rebooked
FROM ranked JOIN portions USING (day) WHERE place > stock
"""
