"""Plain-SQL statement of the archived reservations, for DuckDB over the same tables."""

ARCHIVED_RESERVATIONS = """
WITH RECURSIVE past AS (
  SELECT id FROM foods WHERE id IS NOT NULL GROUP BY id
  HAVING bool_and(coalesce(served_at < (SELECT date_trunc('month', max(served_at)) FROM foods), false))),
links AS (
  SELECT srcreservationid AS a, dstreservationid AS b FROM transfers WHERE srcreservationid + dstreservationid IS NOT NULL
  UNION SELECT dstreservationid, srcreservationid FROM transfers WHERE srcreservationid + dstreservationid IS NOT NULL),
held(id) AS (
  SELECT id FROM reservations WHERE id IS NOT NULL AND (foodid IS NULL OR foodid NOT IN (SELECT id FROM past))
  UNION SELECT links.b FROM held JOIN links ON links.a = held.id)
SELECT id, studentid, foodid, reserved_at FROM reservations
WHERE foodid IN (SELECT id FROM past) AND (id IS NULL OR id NOT IN (SELECT id FROM held))
"""
