"""Plain-SQL statements of the guards' verdicts, for DuckDB.

They rank every incoming row of a key with unbounded windows, a formulation
independent of the bounded top-k plan in :mod:`mealflow.operators.guards`;
the tests compare the two. Messages are spelled as the guards spell them.
"""


def _single_quota(stored, incoming, columns, keys, cap, violation, message, key_exprs=None, eligible="TRUE"):
    key_exprs = key_exprs or {k: k for k in keys}
    known = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    stored_keys = ", ".join(f"{e} AS {k}" for k, e in key_exprs.items())
    incoming_keys = ", ".join(f"{e} AS {k}" for k, e in key_exprs.items() if e != k)
    incoming_keys = (", " + incoming_keys) if incoming_keys else ""
    key_list = ", ".join(keys)
    row_rule, row_message = "", ""
    if eligible != "TRUE":
        row_rule = "WHEN NOT eligible THEN 'min_inventory'"
        row_message = (
            "WHEN NOT eligible THEN 'initial inventory for food ' || coalesce(name, '<NULL>') "
            "|| ' must be at least 500'"
        )
    return f"""
WITH stored AS (
  SELECT {key_list}, count(*) AS n FROM (SELECT {stored_keys} FROM {stored}) s
  WHERE {known} GROUP BY {key_list}),
keyed AS (SELECT *{incoming_keys}, ({eligible}) IS NOT FALSE AS eligible FROM {incoming}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {key_list}, eligible ORDER BY seq) AS rn FROM keyed)
SELECT {columns},
  CASE {row_rule}
       WHEN {known} AND rn + coalesce(n, 0) > {cap} THEN '{violation}' END AS violation,
  CASE {row_message}
       WHEN {known} AND rn + coalesce(n, 0) > {cap} THEN {message} END AS message
FROM ranked LEFT JOIN stored USING ({key_list})
"""


STUDENT_COLUMNS = "seq, studentid, first_name, last_name"
FOOD_COLUMNS = "seq, id, name, served_at, price, inventory"
RESERVATION_COLUMNS = "seq, id, studentid, foodid, reserved_at"
TRANSFER_COLUMNS = "seq, srcreservationid, dstreservationid, changed_at"

UNIQUE_STUDENT_VERDICTS = _single_quota(
    "students", "student_signups", STUDENT_COLUMNS, ["studentid"], 1, "unique_student",
    "'student with id ' || CAST(studentid AS VARCHAR) || ' already exists'",
)

MIN_INVENTORY_VERDICTS = f"""
SELECT {FOOD_COLUMNS},
  CASE WHEN inventory < 500 THEN 'min_inventory' END AS violation,
  CASE WHEN inventory < 500
       THEN 'initial inventory for food ' || coalesce(name, '<NULL>') || ' must be at least 500' END AS message
FROM food_offers
"""

STUDENT_TOTAL_CAP_VERDICTS = _single_quota(
    "reservations", "reservation_requests", RESERVATION_COLUMNS, ["studentid"], 2, "student_total_cap",
    "'student ' || CAST(studentid AS VARCHAR) || ' already holds 2 reservations'",
)

STUDENT_ONE_RESERVATION_VERDICTS = _single_quota(
    "reservations", "reservation_requests", RESERVATION_COLUMNS, ["studentid"], 1, "student_total_cap",
    "'student ' || CAST(studentid AS VARCHAR) || ' already holds 1 reservations'",
)

FOOD_SLOT_CAP_VERDICTS = _single_quota(
    "foods", "food_offers", FOOD_COLUMNS, ["served_at"], 2, "food_slot_cap",
    "'serving time ' || CAST(served_at AS VARCHAR) || ' already has 2 food offerings'",
)

FOOD_DAY_CAP_VERDICTS = _single_quota(
    "foods", "food_offers", FOOD_COLUMNS, ["served_day"], 2, "food_slot_cap",
    "'serving day ' || CAST(served_day AS VARCHAR) || ' already has 2 food offerings'",
    key_exprs={"served_day": "CAST(served_at AS DATE)"},
)

STUDENT_SLOT_CAP_VERDICTS = _single_quota(
    "reservations", "reservation_requests", RESERVATION_COLUMNS, ["studentid", "reserved_at"], 2,
    "student_slot_cap",
    "'student ' || CAST(studentid AS VARCHAR) || ' already holds 2 reservations at ' || CAST(reserved_at AS VARCHAR)",
)

STUDENT_DAY_CAP_VERDICTS = _single_quota(
    "reservations", "reservation_requests", RESERVATION_COLUMNS, ["studentid", "reserved_day"], 1,
    "student_slot_cap",
    "'student ' || CAST(studentid AS VARCHAR) || ' already holds 1 reservations on ' || CAST(reserved_day AS VARCHAR)",
    key_exprs={"studentid": "studentid", "reserved_day": "CAST(reserved_at AS DATE)"},
)

UNIQUE_PAIR_VERDICTS = _single_quota(
    "transfers", "transfer_requests", TRANSFER_COLUMNS, ["srcreservationid", "dstreservationid"], 1,
    "unique_pair",
    "'transfer from reservation ' || CAST(srcreservationid AS VARCHAR) || ' to reservation ' "
    "|| CAST(dstreservationid AS VARCHAR) || ' is already logged'",
)

FOOD_VERDICTS = _single_quota(
    "foods", "food_offers", FOOD_COLUMNS, ["served_at"], 2, "food_slot_cap",
    "'serving time ' || CAST(served_at AS VARCHAR) || ' already has 2 food offerings'",
    eligible="NOT (inventory < 500)",
)

RESERVATION_VERDICTS = f"""
WITH slot_stored AS (
  SELECT studentid, reserved_at, count(*) AS n FROM reservations
  WHERE studentid IS NOT NULL AND reserved_at IS NOT NULL GROUP BY 1, 2),
total_stored AS (
  SELECT studentid, count(*) AS n FROM reservations WHERE studentid IS NOT NULL GROUP BY 1),
slot_ranked AS (
  SELECT r.*, row_number() OVER (PARTITION BY studentid, reserved_at ORDER BY seq) AS slot_rn,
         coalesce(s.n, 0) AS slot_n, coalesce(t.n, 0) AS total_n
  FROM reservation_requests r
  LEFT JOIN slot_stored s USING (studentid, reserved_at)
  LEFT JOIN total_stored t USING (studentid)),
slot_checked AS (
  SELECT *, (reserved_at IS NULL OR studentid IS NULL OR slot_rn + slot_n <= 2) AS slot_ok FROM slot_ranked),
total_checked AS (
  SELECT *, studentid IS NULL OR (slot_ok AND total_n + sum(CASE WHEN slot_ok THEN 1 ELSE 0 END)
         OVER (PARTITION BY studentid ORDER BY seq ROWS UNBOUNDED PRECEDING) <= 2) AS accepted
  FROM slot_checked),
reasons AS (
  SELECT *, reserved_at IS NOT NULL AND slot_n + sum(CASE WHEN accepted THEN 1 ELSE 0 END)
         OVER (PARTITION BY studentid, reserved_at ORDER BY seq ROWS UNBOUNDED PRECEDING) >= 2 AS slot_full
  FROM total_checked)
SELECT {RESERVATION_COLUMNS},
  CASE WHEN accepted THEN NULL WHEN slot_full THEN 'student_slot_cap' ELSE 'student_total_cap' END AS violation,
  CASE WHEN accepted THEN NULL
       WHEN slot_full THEN 'student ' || CAST(studentid AS VARCHAR) || ' already holds 2 reservations at '
                          || CAST(reserved_at AS VARCHAR)
       ELSE 'student ' || CAST(studentid AS VARCHAR) || ' already holds 2 reservations' END AS message
FROM reasons
"""


ADMISSION_SUMMARY = " UNION ALL ".join(
    f"SELECT '{batch}' AS batch, coalesce(violation, 'accepted') AS verdict, count(*) AS rows "
    f"FROM ({sql}) v GROUP BY 2"
    for batch, sql in (
        ("student_signups", UNIQUE_STUDENT_VERDICTS),
        ("food_offers", FOOD_VERDICTS),
        ("reservation_requests", RESERVATION_VERDICTS),
        ("transfer_requests", UNIQUE_PAIR_VERDICTS),
    )
)
