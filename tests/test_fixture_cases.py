"""Reports and rules on small made-up tables whose results were worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from mealflow.operators import guards, reports
from tests.compare import assert_same_rows, spark_rows
from tests.fixture_tables import frames

DAY = dt.date(2024, 1, 15)


@pytest.fixture(scope="module")
def tables(spark):
    return frames(spark)


def test_reservation_counts(tables):
    s, _, _ = tables
    got = spark_rows(reports.reservation_counts(s["foods"], s["reservations"], DAY))
    assert_same_rows(got, [("Soup", 2), ("Rice", 3)])


def test_daily_roster_is_one_row_per_reservation(tables):
    s, _, _ = tables
    got = reports.daily_roster(s["students"], s["reservations"], s["foods"], DAY).collect()
    assert sorted(r["reservation_id"] for r in got) == [1, 2, 3, 4]


def test_recent_transfers_put_null_times_first(tables):
    s, _, _ = tables
    got = spark_rows(reports.recent_transfers(s["transfers"], 3))
    assert [(r[0], r[1]) for r in got] == [(3, 7), (None, 1), (None, 1)]
    assert got[1][2] > got[2][2]


def test_daily_revenue(tables):
    s, _, _ = tables
    assert reports.daily_revenue(s["foods"], s["reservations"], DAY).first()[0] == Decimal("47.25")
    assert reports.daily_revenue(s["foods"], s["reservations"], dt.date(2024, 1, 16)).collect()[0][0] is None
    assert reports.daily_revenue(s["foods"], s["reservations"], dt.date(2024, 1, 17)).collect()[0][0] is None


def test_remaining_inventory(tables):
    s, _, _ = tables
    got = spark_rows(reports.remaining_inventory(s["foods"], s["reservations"]))
    assert_same_rows(got, [("Soup", 499), ("Soup", 599), ("Rice", -2), ("Salad", 700), ("Stew", None)])


def test_student_foods_keeps_duplicates_and_null_names(tables):
    s, _, _ = tables
    got = spark_rows(reports.student_foods(s["students"], s["reservations"], s["foods"]))
    assert_same_rows(got, [("Ada Stone", "Soup"), ("Ada Stone", "Rice"), ("Ben Reed", "Soup"),
                           (None, "Rice"), (None, "Stew")])


def test_reservation_changes(tables):
    s, _, _ = tables
    got = spark_rows(reports.reservation_changes(s["transfers"], s["reservations"], s["foods"], s["students"]))
    assert_same_rows(got, [(1001, "Ada Stone", "Soup", "Rice"), (1001, "Ada Stone", "Soup", "Rice"),
                           (1002, "Ben Reed", "Soup", "Rice"), (1003, None, "Rice", "Stew")])


def test_student_lookup_and_duplicate_pairs(tables):
    s, _, _ = tables
    assert spark_rows(reports.student_lookup(s["students"], 1001)) == [(1001, "Ada", "Stone")]
    assert spark_rows(reports.duplicate_transfer_pairs(s["transfers"])) == [(1, 2, 2)]


@pytest.mark.parametrize("table,batch", [
    ("students", "student_signups"), ("foods", "food_offers"),
    ("reservations", "reservation_requests"), ("transfers", "transfer_requests")])
def test_rules_give_the_hand_worked_verdicts(tables, table, batch):
    s, b, expected = tables
    got = guards.admit(table, s[table], b[batch]).collect()
    assert {r["seq"]: r["violation"] for r in got} == expected[batch]
    for r in got:
        assert (r["message"] is None) == (r["violation"] is None)


def test_rule_messages(tables):
    s, b, _ = tables
    got = {r["seq"]: r["message"] for r in guards.admit("students", s["students"], b["student_signups"]).collect()}
    assert got[1] == "student with id 1001 already exists"
    foods = {r["seq"]: r["message"] for r in guards.admit("foods", s["foods"], b["food_offers"]).collect()}
    assert foods[1] == "initial inventory for food Pie must be at least 500"
    assert foods[4] == "serving time 2024-01-17 12:00:00 already has 2 food offerings"


def test_worked_examples(spark):
    # Two worked examples: Pizza reserved 15 times and Burger 10 times on one
    # day, and student 123 offered again after being stored. Made-up names.
    from mealflow import schemas
    when = dt.datetime(2024, 3, 1, 12, 0)
    foods = spark.createDataFrame([(1, "Pizza", when, Decimal("5.00"), 600), (2, "Burger", when, Decimal("4.00"), 600)],
                                  schemas.FOODS)
    res = spark.createDataFrame([(i, 2000 + i, 1 if i < 15 else 2, when) for i in range(25)], schemas.RESERVATIONS)
    assert_same_rows(spark_rows(reports.reservation_counts(foods, res, when.date())), [("Pizza", 15), ("Burger", 10)])
    stored = spark.createDataFrame([(123, "A", "B")], schemas.STUDENTS)
    batch = spark.createDataFrame([(1, 123, "A", "B")], schemas.STUDENT_SIGNUPS)
    assert guards.guard_unique_student(stored, batch).first()["message"] == "student with id 123 already exists"
