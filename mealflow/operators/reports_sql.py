"""Plain-SQL statements of what the reports return, for DuckDB.

Each constant states one report over tables registered under their own names
(``students``, ``foods``, ``reservations``, ``transfers``). The tests run them
in DuckDB and compare the Spark results with them. Reports that take a day use
the latest serving day on record, as the jobs in :mod:`mealflow.jobs` do.
"""

LATEST_DAY = "(SELECT max(CAST(served_at AS DATE)) FROM foods)"

RESERVATION_COUNTS_ON_LATEST_DAY = f"""
SELECT f.name AS food_name, count(r.id) AS reservation_count
FROM foods f JOIN reservations r ON f.id = r.foodid
WHERE CAST(f.served_at AS DATE) = {LATEST_DAY}
GROUP BY f.name
"""

DAILY_ROSTER_ON_LATEST_DAY = f"""
SELECT s.studentid, s.first_name, s.last_name, r.id AS reservation_id, r.foodid,
       r.reserved_at, f.name AS food_name, f.served_at, f.price, f.inventory
FROM students s
JOIN reservations r ON s.studentid = r.studentid
JOIN foods f ON r.foodid = f.id
WHERE CAST(f.served_at AS DATE) = {LATEST_DAY}
"""

TEN_RECENT_TRANSFERS = """
SELECT srcreservationid, dstreservationid, changed_at
FROM transfers
ORDER BY changed_at DESC NULLS FIRST, srcreservationid ASC NULLS LAST, dstreservationid ASC NULLS LAST
LIMIT 10
"""

DAILY_REVENUE_ON_LATEST_DAY = f"""
SELECT CAST(sum(f.price) AS DECIMAL(22,2)) AS daily_revenue
FROM reservations r JOIN foods f ON r.foodid = f.id
WHERE CAST(f.served_at AS DATE) = {LATEST_DAY}
"""

STUDENT_1001 = "SELECT * FROM students WHERE studentid = 1001"

DUPLICATE_TRANSFER_PAIRS = """
SELECT srcreservationid, dstreservationid, count(*) AS row_count
FROM transfers
WHERE srcreservationid IS NOT NULL AND dstreservationid IS NOT NULL
GROUP BY srcreservationid, dstreservationid
HAVING count(*) >= 2
"""

RESERVATION_COUNTS_BY_DAY = """
SELECT CAST(f.served_at AS DATE) AS day, f.name AS food_name, count(r.id) AS reservation_count
FROM foods f JOIN reservations r ON f.id = r.foodid
WHERE f.served_at IS NOT NULL
GROUP BY 1, 2
"""

REVENUE_BY_DAY = """
SELECT CAST(f.served_at AS DATE) AS day, CAST(sum(f.price) AS DECIMAL(22,2)) AS daily_revenue,
       count(r.id) AS reservation_count
FROM foods f JOIN reservations r ON f.id = r.foodid
WHERE f.served_at IS NOT NULL
GROUP BY 1
"""

REVENUE_BY_MONTH = """
SELECT strftime(f.served_at, '%Y-%m') AS month, CAST(sum(f.price) AS DECIMAL(22,2)) AS revenue,
       count(r.id) AS reservation_count
FROM foods f JOIN reservations r ON f.id = r.foodid
WHERE f.served_at IS NOT NULL
GROUP BY 1
"""

TOP_THREE_FOODS_BY_MONTH = """
SELECT * FROM (
  SELECT month, food_name, reservation_count,
         CAST(rank() OVER (PARTITION BY month ORDER BY reservation_count DESC) AS INTEGER) AS rank
  FROM (SELECT strftime(f.served_at, '%Y-%m') AS month, f.name AS food_name, count(r.id) AS reservation_count
        FROM foods f JOIN reservations r ON f.id = r.foodid
        WHERE f.served_at IS NOT NULL AND f.name IS NOT NULL
        GROUP BY 1, 2) c
) ranked WHERE rank <= 3
"""

STUDENT_SPEND = """
SELECT r.studentid, count(DISTINCT r.rowid) AS reservation_count, count(f.price) AS priced_count,
       CAST(sum(f.price) AS DECIMAL(22,2)) AS total_spent
FROM (SELECT row_number() OVER () AS rowid, * FROM reservations WHERE studentid IS NOT NULL) r
LEFT JOIN foods f ON r.foodid = f.id
GROUP BY r.studentid
"""

FOOD_FILL_RATE = """
SELECT f.id, f.name AS food_name, f.served_at, f.inventory, coalesce(s.n, 0) AS reservation_count,
       coalesce(s.n, 0) / CAST(f.inventory AS DOUBLE) AS fill_rate
FROM foods f
LEFT JOIN (SELECT foodid, count(id) AS n FROM reservations GROUP BY foodid) s ON f.id = s.foodid
WHERE f.inventory > 0
"""

OVERSOLD_FOODS = """
SELECT f.id, f.name AS food_name, f.served_at, f.inventory, coalesce(s.n, 0) AS reservation_count,
       f.inventory - coalesce(s.n, 0) AS remaining_count
FROM foods f
LEFT JOIN (SELECT foodid, count(id) AS n FROM reservations GROUP BY foodid) s ON f.id = s.foodid
WHERE f.inventory IS NOT NULL AND f.inventory < coalesce(s.n, 0)
"""

DAILY_SUMMARY = """
WITH n AS (SELECT foodid, count(id) AS n FROM reservations GROUP BY foodid),
served AS (SELECT *, CAST(served_at AS DATE) AS day FROM foods WHERE served_at IS NOT NULL),
per_day AS (
  SELECT day, count(*) AS foods_served,
         count(*) FILTER (WHERE inventory - coalesce(n.n, 0) < 0) AS oversold_foods
  FROM served LEFT JOIN n ON served.id = n.foodid GROUP BY day),
pairs AS (
  SELECT day, count(r.id) AS reservation_count, count(DISTINCT r.studentid) AS distinct_students,
         CAST(sum(served.price) AS DECIMAL(22,2)) AS revenue
  FROM served JOIN reservations r ON served.id = r.foodid GROUP BY day)
SELECT per_day.day, foods_served, coalesce(reservation_count, 0) AS reservation_count,
       coalesce(distinct_students, 0) AS distinct_students, revenue, oversold_foods
FROM per_day LEFT JOIN pairs ON per_day.day = pairs.day
"""

TRANSFER_ACTIVITY_BY_STUDENT = """
WITH outs AS (SELECT r.studentid, count(*) AS n FROM transfers t JOIN reservations r
              ON r.id = t.srcreservationid WHERE r.studentid IS NOT NULL GROUP BY 1),
ins AS (SELECT r.studentid, count(*) AS n FROM transfers t JOIN reservations r
        ON r.id = t.dstreservationid WHERE r.studentid IS NOT NULL GROUP BY 1)
SELECT coalesce(outs.studentid, ins.studentid) AS studentid,
       coalesce(outs.n, 0) AS transfers_out, coalesce(ins.n, 0) AS transfers_in
FROM outs FULL OUTER JOIN ins ON outs.studentid = ins.studentid
"""

CROSS_STUDENT_TRANSFERS = """
SELECT t.srcreservationid, t.dstreservationid, t.changed_at,
       r1.studentid AS from_studentid, r2.studentid AS to_studentid
FROM transfers t
JOIN reservations r1 ON r1.id = t.srcreservationid
JOIN reservations r2 ON r2.id = t.dstreservationid
WHERE r1.studentid <> r2.studentid
"""

LATE_RESERVATIONS = """
SELECT r.id, r.studentid, r.foodid, r.reserved_at, f.served_at,
       CAST(date_diff('second', f.served_at, r.reserved_at) AS BIGINT) AS late_seconds
FROM reservations r JOIN foods f ON r.foodid = f.id
WHERE r.reserved_at > f.served_at
"""

UNRESERVED_PORTIONS_BY_DAY = """
SELECT CAST(f.served_at AS DATE) AS day, count(*) AS offerings,
       CAST(sum(f.inventory) AS BIGINT) AS stocked_portions,
       CAST(sum(coalesce(s.n, 0)) AS BIGINT) AS reserved_portions,
       CAST(sum(greatest(f.inventory - coalesce(s.n, 0), 0)) AS BIGINT) AS unreserved_portions
FROM foods f
LEFT JOIN (SELECT foodid, count(id) AS n FROM reservations GROUP BY foodid) s ON f.id = s.foodid
WHERE f.served_at IS NOT NULL AND f.inventory IS NOT NULL
GROUP BY 1
"""
