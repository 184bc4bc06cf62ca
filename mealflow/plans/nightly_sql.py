"""Plain-SQL statement of what a nightly load publishes, for DuckDB over the same tables."""

from mealflow.operators.guards_sql import FOOD_VERDICTS, RESERVATION_VERDICTS

SUMMARIES_OF_CHANGED_DAYS = f"""
WITH all_foods AS (
  SELECT id, served_at, price, inventory, FALSE AS is_new FROM foods
  UNION ALL SELECT id, served_at, price, inventory, TRUE FROM ({FOOD_VERDICTS}) v WHERE violation IS NULL),
all_reservations AS (
  SELECT id, studentid, foodid, FALSE AS is_new FROM reservations
  UNION ALL SELECT id, studentid, foodid, TRUE FROM ({RESERVATION_VERDICTS}) v WHERE violation IS NULL),
offers AS (
  SELECT *, CAST(served_at AS DATE) AS day, row_number() OVER () AS offer FROM all_foods WHERE served_at IS NOT NULL),
pairs AS (
  SELECT o.day, o.offer, o.price, r.id, r.studentid, r.is_new
  FROM offers o JOIN all_reservations r ON r.foodid = o.id),
changed AS (SELECT day FROM offers WHERE is_new UNION SELECT day FROM pairs WHERE is_new),
per_offer AS (SELECT offer, count(id) AS reserved FROM pairs GROUP BY offer),
per_day AS (
  SELECT day, count(*) AS foods_served,
         count(CASE WHEN inventory < coalesce(reserved, 0) THEN 1 END) AS oversold_foods
  FROM offers LEFT JOIN per_offer USING (offer) GROUP BY day),
pairs_per_day AS (
  SELECT day, count(id) AS reservation_count, count(DISTINCT studentid) AS distinct_students,
         CAST(sum(price) AS DECIMAL(22,2)) AS revenue
  FROM pairs GROUP BY day)
SELECT day, foods_served, coalesce(reservation_count, 0) AS reservation_count,
       coalesce(distinct_students, 0) AS distinct_students, revenue, oversold_foods
FROM changed JOIN per_day USING (day) LEFT JOIN pairs_per_day USING (day)
"""
