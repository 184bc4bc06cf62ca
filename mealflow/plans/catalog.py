"""SQL access: the tables and views by name, and reports as SQL functions.

After :func:`register_views`, SQL users can query ``students``, ``foods``,
``reservations`` and ``transfers`` and the views ``food_student`` and
``transaction_student``. :func:`register_table_functions` adds the daily and
inventory reports as table-valued functions, and
:func:`register_scalar_functions` adds ``daily_revenue(day)`` for use inside
expressions. All are temporary (session-scoped) and planned by Catalyst like
any query; the SQL bodies state the same results as the DataFrame reports in
:mod:`mealflow.operators.reports`, which the tests check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealflow.operators import reports

TABLES = ("students", "foods", "reservations", "transfers")

# Per-food counts of reservations, made before any join (as in the DataFrame
# reports): "pairs" weighs prices, "reserved" counts reservations with an id.
PER_FOOD = (
    "(SELECT foodid, count(*) AS pairs, count(id) AS reserved "
    "FROM reservations WHERE foodid IS NOT NULL GROUP BY foodid)"
)

ON_DAY = (
    "f.served_at >= CAST(day AS TIMESTAMP_NTZ) "
    "AND f.served_at < CAST(date_add(day, 1) AS TIMESTAMP_NTZ)"
)

TABLE_FUNCTIONS = {
    "reservation_counts": f"""
CREATE OR REPLACE TEMPORARY FUNCTION reservation_counts(day DATE DEFAULT current_date())
RETURNS TABLE (food_name STRING, reservation_count BIGINT)
RETURN SELECT f.name, CAST(sum(c.reserved) AS BIGINT)
  FROM foods f JOIN {PER_FOOD} c ON f.id = c.foodid
  WHERE {ON_DAY}
  GROUP BY f.name
""",
    "daily_roster": f"""
CREATE OR REPLACE TEMPORARY FUNCTION daily_roster(day DATE DEFAULT current_date())
RETURNS TABLE (studentid BIGINT, first_name STRING, last_name STRING, reservation_id BIGINT,
               foodid BIGINT, reserved_at TIMESTAMP_NTZ, food_name STRING, served_at TIMESTAMP_NTZ,
               price DECIMAL(12,2), inventory INT)
RETURN SELECT s.studentid, s.first_name, s.last_name, r.id, r.foodid, r.reserved_at,
              f.name, f.served_at, f.price, f.inventory
  FROM students s
  JOIN reservations r ON s.studentid = r.studentid
  JOIN foods f ON r.foodid = f.id
  WHERE {ON_DAY}
""",
    "recent_transfers": """
CREATE OR REPLACE TEMPORARY FUNCTION recent_transfers()
RETURNS TABLE (srcreservationid BIGINT, dstreservationid BIGINT, changed_at TIMESTAMP_NTZ)
RETURN SELECT srcreservationid, dstreservationid, changed_at
  FROM transfers
  ORDER BY changed_at DESC NULLS FIRST, srcreservationid ASC NULLS LAST, dstreservationid ASC NULLS LAST
  LIMIT 10
""",
    "remaining_inventory": f"""
CREATE OR REPLACE TEMPORARY FUNCTION remaining_inventory()
RETURNS TABLE (food_name STRING, remaining_count BIGINT)
RETURN SELECT f.name, CAST(f.inventory AS BIGINT) - coalesce(c.reserved, 0)
  FROM foods f LEFT JOIN {PER_FOOD} c ON f.id = c.foodid
""",
}

SCALAR_FUNCTIONS = {
    "daily_revenue": f"""
CREATE OR REPLACE TEMPORARY FUNCTION daily_revenue(day DATE DEFAULT current_date())
RETURNS DECIMAL(22,2)
RETURN (SELECT CAST(sum(f.price * c.pairs) AS DECIMAL(22,2))
  FROM foods f JOIN {PER_FOOD} c ON f.id = c.foodid
  WHERE {ON_DAY})
""",
}


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Expose the four tables and the views ``food_student`` and ``transaction_student``."""
    for name in TABLES:
        tables[name].createOrReplaceTempView(name)
    reports.student_foods(tables["students"], tables["reservations"], tables["foods"]).createOrReplaceTempView(
        "food_student"
    )
    reports.reservation_changes(
        tables["transfers"], tables["reservations"], tables["foods"], tables["students"]
    ).createOrReplaceTempView("transaction_student")


def register_table_functions(spark: SparkSession) -> None:
    """Make the reports callable from SQL, e.g. ``SELECT * FROM reservation_counts(DATE'2025-06-30')``.

    Needs the views of :func:`register_views`.
    """
    for statement in TABLE_FUNCTIONS.values():
        spark.sql(statement)


def register_scalar_functions(spark: SparkSession) -> None:
    """Make ``daily_revenue(day)`` usable inside SQL expressions. Needs :func:`register_views`."""
    for statement in SCALAR_FUNCTIONS.values():
        spark.sql(statement)


def register_all(spark: SparkSession, tables: dict[str, DataFrame]) -> None:
    """Views, table functions and scalar functions in one call."""
    register_views(spark, tables)
    register_table_functions(spark)
    register_scalar_functions(spark)
