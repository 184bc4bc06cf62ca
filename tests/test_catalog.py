"""The SQL views and functions return what the DataFrame reports return."""

from mealflow import jobs
from mealflow.operators import reports
from mealflow.plans import catalog
from mealflow.sources.tables import read_table, table_path
from tests.compare import assert_same_rows, spark_rows


def _tables(spark, data_dir):
    return {n: read_table(spark, table_path(data_dir, n), n) for n in catalog.TABLES}


def test_sql_functions_and_views_equal_reports(spark, odd):
    t = _tables(spark, odd)
    catalog.register_all(spark, t)
    day = jobs.latest_serving_day(t["foods"])
    checks = [
        (f"SELECT * FROM reservation_counts(DATE'{day}')", reports.reservation_counts(t["foods"], t["reservations"], day)),
        (f"SELECT * FROM daily_roster(DATE'{day}')",
         reports.daily_roster(t["students"], t["reservations"], t["foods"], day)),
        ("SELECT * FROM remaining_inventory()", reports.remaining_inventory(t["foods"], t["reservations"])),
        (f"SELECT daily_revenue(DATE'{day}') AS daily_revenue",
         reports.daily_revenue(t["foods"], t["reservations"], day)),
        ("SELECT * FROM food_student", reports.student_foods(t["students"], t["reservations"], t["foods"])),
        ("SELECT * FROM transaction_student",
         reports.reservation_changes(t["transfers"], t["reservations"], t["foods"], t["students"])),
    ]
    for sql, df in checks:
        assert_same_rows(spark_rows(spark.sql(sql)), spark_rows(df))
    assert_same_rows(spark_rows(spark.sql("SELECT * FROM recent_transfers()")),
                     spark_rows(reports.recent_transfers(t["transfers"])), ordered=True)


def test_scalar_function_inside_an_expression(spark, odd):
    t = _tables(spark, odd)
    catalog.register_all(spark, t)
    day = jobs.latest_serving_day(t["foods"])
    row = spark.sql(
        f"SELECT coalesce(daily_revenue(DATE'{day}'), 0) * 2 AS doubled, daily_revenue(DATE'1999-01-01') AS none"
    ).first()
    single = reports.daily_revenue(t["foods"], t["reservations"], day).first()[0]
    assert row["doubled"] == (single or 0) * 2
    assert row["none"] is None
