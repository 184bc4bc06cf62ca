"""Plain-SQL statements of what the streaming jobs hold once the whole stream
has arrived, for DuckDB over the same tables."""

from mealflow.operators.guards_sql import ADMISSION_SUMMARY

LIVE_RESERVATION_COUNTS = """
SELECT CAST(f.served_at AS DATE) AS day, f.name AS food_name, count(r.id) AS reservation_count
FROM foods f JOIN reservation_requests r ON f.id = r.foodid
WHERE f.served_at IS NOT NULL
GROUP BY 1, 2
"""

LIVE_DAILY_REVENUE = """
SELECT CAST(f.served_at AS DATE) AS day, CAST(sum(f.price) AS DECIMAL(22,2)) AS daily_revenue
FROM foods f JOIN reservation_requests r ON f.id = r.foodid
WHERE f.served_at IS NOT NULL
GROUP BY 1
"""

LIVE_REMAINING_INVENTORY = """
SELECT f.id, f.name AS food_name, f.inventory - coalesce(s.n, 0) AS remaining_count
FROM foods f
LEFT JOIN (SELECT foodid, count(id) AS n
           FROM (SELECT id, foodid FROM reservations UNION ALL SELECT id, foodid FROM reservation_requests)
           GROUP BY foodid) s ON f.id = s.foodid
"""

FIRST_ARRIVALS = """
SELECT seq, id, studentid, foodid, reserved_at FROM reservation_requests WHERE id IS NULL
UNION ALL
SELECT seq, id, studentid, foodid, reserved_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS rn
  FROM reservation_requests WHERE id IS NOT NULL) WHERE rn = 1
"""

LATE_REQUESTS = """
SELECT seq, id, studentid, foodid, reserved_at, high_mark,
       CAST(date_diff('second', reserved_at, high_mark) AS BIGINT) AS lateness_seconds
FROM (SELECT *, max(reserved_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
      FROM reservation_requests WHERE reserved_at IS NOT NULL)
WHERE reserved_at < high_mark - INTERVAL 1 HOUR
"""

RELEASED_TRANSFERS = """
WITH known AS (SELECT id FROM reservations UNION SELECT id FROM reservation_requests)
SELECT t.seq, t.srcreservationid, t.dstreservationid, t.changed_at
FROM transfer_requests t
JOIN known s ON s.id = t.srcreservationid
JOIN known d ON d.id = t.dstreservationid
"""

VERDICT_COUNTS = f"""
WITH every(batch, verdict) AS (VALUES
  ('student_signups', 'accepted'), ('student_signups', 'unique_student'),
  ('food_offers', 'accepted'), ('food_offers', 'min_inventory'), ('food_offers', 'food_slot_cap'),
  ('reservation_requests', 'accepted'), ('reservation_requests', 'student_slot_cap'),
  ('reservation_requests', 'student_total_cap'),
  ('transfer_requests', 'accepted'), ('transfer_requests', 'unique_pair'))
SELECT batch, verdict, coalesce(s.rows, 0) AS row_count
FROM every LEFT JOIN ({ADMISSION_SUMMARY}) s USING (batch, verdict)
"""
