"""Plain-SQL statements of what the audits return, for DuckDB."""

DUPLICATE_STUDENTS = """
SELECT studentid, count(*) AS row_count, count(DISTINCT (first_name, last_name)) AS name_variants
FROM students WHERE studentid IS NOT NULL GROUP BY studentid HAVING count(*) >= 2
"""

STUDENTS_OVER_TOTAL_CAP = """
SELECT studentid, count(*) AS reservation_count, count(*) - 2 AS excess
FROM reservations WHERE studentid IS NOT NULL GROUP BY studentid HAVING count(*) > 2
"""

SERVING_TIMES_OVER_CAP = """
SELECT served_at, count(*) AS food_count, count(*) - 2 AS excess
FROM foods WHERE served_at IS NOT NULL GROUP BY served_at HAVING count(*) > 2
"""

STUDENT_TIMES_OVER_CAP = """
SELECT studentid, reserved_at, count(*) AS reservation_count, count(*) - 2 AS excess
FROM reservations WHERE studentid IS NOT NULL AND reserved_at IS NOT NULL
GROUP BY studentid, reserved_at HAVING count(*) > 2
"""

LOW_INVENTORY_FOODS = "SELECT * FROM foods WHERE inventory < 500"

ORPHAN_RESERVATIONS = """
SELECT r.*, (r.studentid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students s WHERE s.studentid = r.studentid))
              AS unknown_student,
            (r.foodid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM foods f WHERE f.id = r.foodid)) AS unknown_food
FROM reservations r
WHERE (r.studentid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students s WHERE s.studentid = r.studentid))
   OR (r.foodid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM foods f WHERE f.id = r.foodid))
"""

ORPHAN_TRANSFERS = """
SELECT t.*, (t.srcreservationid IS NOT NULL AND NOT EXISTS
                (SELECT 1 FROM reservations r WHERE r.id = t.srcreservationid)) AS unknown_source,
            (t.dstreservationid IS NOT NULL AND NOT EXISTS
                (SELECT 1 FROM reservations r WHERE r.id = t.dstreservationid)) AS unknown_destination
FROM transfers t
WHERE (t.srcreservationid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reservations r WHERE r.id = t.srcreservationid))
   OR (t.dstreservationid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reservations r WHERE r.id = t.dstreservationid))
"""

DUPLICATE_RESERVATION_ROWS = """
SELECT id, studentid, foodid, reserved_at, count(*) AS copies
FROM reservations GROUP BY ALL HAVING count(*) >= 2
"""

DISTINCT_RESERVATIONS = "SELECT DISTINCT id, studentid, foodid, reserved_at FROM reservations"

FOOD_NAME_VARIANTS = """
WITH spelled AS (
  SELECT name, count(*) AS n,
         lower(trim(regexp_replace(nfc_normalize(name), '\\s+', ' ', 'g'))) AS normal_name
  FROM foods WHERE name IS NOT NULL GROUP BY name)
SELECT normal_name, count(*) AS spellings, CAST(sum(n) AS BIGINT) AS food_rows
FROM spelled GROUP BY normal_name HAVING count(*) >= 2
"""

INTEGRITY_SUMMARY = """
SELECT 'unique_student' AS rule, CAST(coalesce(sum(greatest(n - 1, 0)), 0) AS BIGINT) AS violating_rows
  FROM (SELECT count(*) AS n FROM students WHERE studentid IS NOT NULL GROUP BY studentid)
UNION ALL SELECT 'min_inventory', count(*) FROM foods WHERE inventory < 500
UNION ALL SELECT 'food_slot_cap', CAST(coalesce(sum(greatest(n - 2, 0)), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM foods WHERE served_at IS NOT NULL GROUP BY served_at)
UNION ALL SELECT 'student_total_cap', CAST(coalesce(sum(greatest(n - 2, 0)), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM reservations WHERE studentid IS NOT NULL GROUP BY studentid)
UNION ALL SELECT 'student_slot_cap', CAST(coalesce(sum(greatest(n - 2, 0)), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM reservations WHERE studentid IS NOT NULL AND reserved_at IS NOT NULL
        GROUP BY studentid, reserved_at)
UNION ALL SELECT 'unique_pair', CAST(coalesce(sum(greatest(n - 1, 0)), 0) AS BIGINT)
  FROM (SELECT count(*) AS n FROM transfers WHERE srcreservationid IS NOT NULL AND dstreservationid IS NOT NULL
        GROUP BY srcreservationid, dstreservationid)
UNION ALL SELECT 'unknown_student', count(*) FROM reservations r
  WHERE r.studentid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM students s WHERE s.studentid = r.studentid)
UNION ALL SELECT 'unknown_food', count(*) FROM reservations r
  WHERE r.foodid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM foods f WHERE f.id = r.foodid)
UNION ALL SELECT 'unknown_reservation', count(*) FROM transfers t
  WHERE (t.srcreservationid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reservations r WHERE r.id = t.srcreservationid))
     OR (t.dstreservationid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM reservations r WHERE r.id = t.dstreservationid))
"""

SERVING_DAYS_OVER_CAP = """
SELECT CAST(served_at AS DATE) AS day, count(*) AS food_count, count(*) - 2 AS excess
FROM foods WHERE served_at IS NOT NULL GROUP BY 1 HAVING count(*) > 2
"""

STUDENT_DAYS_OVER_CAP = """
SELECT studentid, CAST(reserved_at AS DATE) AS day, count(*) AS reservation_count, count(*) - 1 AS excess
FROM reservations WHERE studentid IS NOT NULL AND reserved_at IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 1
"""
