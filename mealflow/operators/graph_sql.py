"""Plain-SQL statements of the transfer graph jobs, for DuckDB.

Recursive queries keyed on the pair being searched (``USING KEY``), so that a
pair keeps only its fewest hops and the recursion stops when nothing
improves; they state the same results as :mod:`mealflow.operators.graph`.
"""

_EDGES = """edges AS (
  SELECT DISTINCT srcreservationid AS src, dstreservationid AS dst FROM transfers
  WHERE srcreservationid IS NOT NULL AND dstreservationid IS NOT NULL{extra})"""

_REACH = """reach(start_id, node, hops) USING KEY (start_id, node) AS (
  SELECT src, dst, 1 FROM edges
  UNION
  SELECT r.start_id, e.dst, r.hops + 1
  FROM reach r JOIN edges e ON r.node = e.src
  LEFT JOIN recurring.reach old ON old.start_id = r.start_id AND old.node = e.dst
  WHERE old.hops IS NULL OR old.hops > r.hops + 1)"""

CHAINS_TO_FINAL_RESERVATIONS = f"""
WITH RECURSIVE {_EDGES.format(extra=" AND srcreservationid <> dstreservationid")},
{_REACH}
SELECT start_id, node AS end_id, CAST(hops AS INTEGER) AS hops
FROM reach WHERE node NOT IN (SELECT src FROM edges)
"""

SHORTEST_CYCLES = f"""
WITH RECURSIVE {_EDGES.format(extra="")},
{_REACH}
SELECT start_id AS reservation_id, CAST(hops AS INTEGER) AS cycle_length
FROM reach WHERE start_id = node
"""

CONNECTED_GROUPS = """
WITH RECURSIVE nodes AS (
  SELECT srcreservationid AS id FROM transfers WHERE srcreservationid IS NOT NULL
  UNION SELECT dstreservationid FROM transfers WHERE dstreservationid IS NOT NULL),
links AS (
  SELECT srcreservationid AS a, dstreservationid AS b FROM transfers
  WHERE srcreservationid IS NOT NULL AND dstreservationid IS NOT NULL
  UNION SELECT dstreservationid, srcreservationid FROM transfers
  WHERE srcreservationid IS NOT NULL AND dstreservationid IS NOT NULL),
label(id, grp) USING KEY (id) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT c.id, c.grp FROM (
    SELECT l.b AS id, min(lab.grp) AS grp FROM label lab JOIN links l ON l.a = lab.id GROUP BY l.b) c
  JOIN recurring.label old ON old.id = c.id
  WHERE c.grp < old.grp)
SELECT id AS reservation_id, grp AS group_id, count(*) OVER (PARTITION BY grp) AS group_size FROM label
"""

CHAIN_END_OWNERS = f"""
WITH RECURSIVE {_EDGES.format(extra=" AND srcreservationid <> dstreservationid")},
{_REACH},
chains AS (SELECT start_id, node AS end_id, hops FROM reach WHERE node NOT IN (SELECT src FROM edges))
SELECT c.start_id, c.end_id, CAST(c.hops AS INTEGER) AS hops,
       r1.studentid AS from_studentid, r2.studentid AS to_studentid
FROM chains c
LEFT JOIN reservations r1 ON r1.id = c.start_id
LEFT JOIN reservations r2 ON r2.id = c.end_id
"""
