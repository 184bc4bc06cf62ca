"""Plain-SQL statements of the repair jobs' results, for DuckDB over the same tables."""

STANDING_RESERVATIONS = """
WITH moves AS (
  SELECT srcreservationid AS src, dstreservationid AS dst, coalesce(changed_at, TIMESTAMP '9999-12-31') AS moved
  FROM transfers WHERE srcreservationid <> dstreservationid),
latest AS (
  SELECT id, max(moved) AS moved
  FROM (SELECT src AS id, moved FROM moves UNION ALL SELECT dst, moved FROM moves) GROUP BY id)
SELECT id, studentid, foodid, reserved_at FROM reservations r
WHERE NOT EXISTS (SELECT 1 FROM latest l JOIN moves m ON m.src = l.id AND m.moved = l.moved WHERE l.id = r.id)
"""

REPAIRED_TABLE_COUNTS = """
WITH linked AS (
  SELECT * FROM reservations
  WHERE (studentid IS NULL OR studentid IN (SELECT studentid FROM students WHERE studentid IS NOT NULL))
    AND (foodid IS NULL OR foodid IN (SELECT id FROM foods WHERE id IS NOT NULL))),
joined AS (
  SELECT * FROM transfers
  WHERE (srcreservationid IS NULL OR srcreservationid IN (SELECT id FROM linked WHERE id IS NOT NULL))
    AND (dstreservationid IS NULL OR dstreservationid IN (SELECT id FROM linked WHERE id IS NOT NULL))),
counted AS (
  SELECT 'students' AS table_name, count(*) AS rows_in, 0 AS unknown_reference,
         count(studentid) - count(DISTINCT studentid) AS repeated_key FROM students
  UNION ALL
  SELECT 'foods', count(*), 0, count(id) - count(DISTINCT id) FROM foods
  UNION ALL
  SELECT 'reservations', (SELECT count(*) FROM reservations), (SELECT count(*) FROM reservations) - count(*),
         count(id) - count(DISTINCT id) FROM linked
  UNION ALL
  SELECT 'transfers', (SELECT count(*) FROM transfers), (SELECT count(*) FROM transfers) - count(*),
         count(srcreservationid + dstreservationid)
         - count(DISTINCT CASE WHEN srcreservationid + dstreservationid IS NOT NULL
                               THEN (srcreservationid, dstreservationid) END)
  FROM joined)
SELECT *, rows_in - unknown_reference - repeated_key AS rows_kept FROM counted
"""

UNIFIED_FOOD_NAMES = r"""
WITH spelled AS (
  SELECT name, count(*) AS n, trim(regexp_replace(nfc_normalize(name), '[\s\p{Z}]+', ' ', 'g')) AS clean
  FROM foods WHERE name IS NOT NULL GROUP BY name),
forms AS (SELECT lower(clean) AS dish, clean, sum(n) AS n FROM spelled GROUP BY 1, 2),
best AS (SELECT dish, first(clean ORDER BY n DESC, clean) AS unified FROM forms GROUP BY dish)
SELECT f.id, b.unified AS name, f.served_at, f.price, f.inventory
FROM foods f LEFT JOIN spelled s ON s.name = f.name LEFT JOIN best b ON b.dish = lower(s.clean)
"""

BILLS_PER_STUDENT_AND_MONTH = f"""
WITH meals AS (SELECT DISTINCT * FROM ({STANDING_RESERVATIONS}) standing),
priced AS (
  SELECT id, min(served_at) AS served_at, min(price) AS price
  FROM (SELECT DISTINCT id, served_at, price FROM foods WHERE id IS NOT NULL)
  GROUP BY id HAVING count(*) = 1 AND min(served_at) IS NOT NULL AND min(price) >= 0)
SELECT m.studentid, strftime(p.served_at, '%Y-%m') AS month, count(*) AS meals, CAST(sum(p.price) AS DECIMAL(22,2)) AS amount
FROM meals m JOIN priced p ON p.id = m.foodid
WHERE m.studentid IN (SELECT studentid FROM students WHERE studentid IS NOT NULL)
GROUP BY 1, 2
"""
