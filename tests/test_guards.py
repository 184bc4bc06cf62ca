"""The guards equal inserting rows one at a time, on the full tables and on odd rows."""

import pytest

from mealflow import jobs
from tests.models import insert_one_at_a_time, key_of


def rows(spark, data_dir, name):
    from mealflow.sources.tables import read_table, read_batch, table_path
    from mealflow import schemas
    reader = read_table if name in schemas.STORED else read_batch
    return [r.asDict() for r in reader(spark, table_path(data_dir, name), name).collect()]


def low_inventory(row):
    return row["inventory"] is not None and row["inventory"] < 500


def day(parts):
    return tuple(p.date() if hasattr(p, "date") else p for p in parts)


CASES = {
    "guard_unique_student": ("students", "student_signups", [], [("unique_student", key_of("studentid"), 1)]),
    "guard_min_inventory": (None, "food_offers", [("min_inventory", low_inventory)], []),
    "guard_student_total_cap": (
        "reservations", "reservation_requests", [], [("student_total_cap", key_of("studentid"), 2)]),
    "guard_food_slot_cap": ("foods", "food_offers", [], [("food_slot_cap", key_of("served_at"), 2)]),
    "guard_student_slot_cap": (
        "reservations", "reservation_requests", [], [("student_slot_cap", key_of("studentid", "reserved_at"), 2)]),
    "guard_unique_pair": (
        "transfers", "transfer_requests", [], [("unique_pair", key_of("srcreservationid", "dstreservationid"), 1)]),
    "admit_foods": (
        "foods", "food_offers", [("min_inventory", low_inventory)], [("food_slot_cap", key_of("served_at"), 2)]),
    "admit_reservations": (
        "reservations", "reservation_requests", [],
        [("student_slot_cap", key_of("studentid", "reserved_at"), 2), ("student_total_cap", key_of("studentid"), 2)]),
    "guard_food_day_cap": (
        "foods", "food_offers", [], [("food_slot_cap", key_of("served_at", transform=day), 2)]),
    "guard_student_day_cap": (
        "reservations", "reservation_requests", [],
        [("student_slot_cap", key_of("studentid", "reserved_at", transform=day), 1)]),
    "guard_student_one_reservation": (
        "reservations", "reservation_requests", [], [("student_total_cap", key_of("studentid"), 1)]),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_guard_equals_one_at_a_time(spark, request, scale, name):
    data_dir = request.getfixturevalue(scale)
    stored_name, batch_name, row_rules, quotas = CASES[name]
    stored = rows(spark, data_dir, stored_name) if stored_name else []
    batch = rows(spark, data_dir, batch_name)
    expected = insert_one_at_a_time(stored, batch, row_rules, quotas)
    result = getattr(jobs, name)(spark, data_dir).collect()
    assert len(result) == len(batch)
    got = {r["seq"]: r["violation"] for r in result}
    assert got == expected
    for r in result:
        assert (r["violation"] is None) == (r["message"] is None)
    # every incoming column passes through unchanged
    by_seq = {r["seq"]: r for r in batch}
    for r in result:
        d = r.asDict()
        assert {k: d[k] for k in by_seq[r["seq"]]} == by_seq[r["seq"]]


from mealflow.operators import guards_sql as gq
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

SQL_CASES = {
    "guard_unique_student": gq.UNIQUE_STUDENT_VERDICTS,
    "guard_min_inventory": gq.MIN_INVENTORY_VERDICTS,
    "guard_student_total_cap": gq.STUDENT_TOTAL_CAP_VERDICTS,
    "guard_food_slot_cap": gq.FOOD_SLOT_CAP_VERDICTS,
    "guard_student_slot_cap": gq.STUDENT_SLOT_CAP_VERDICTS,
    "guard_unique_pair": gq.UNIQUE_PAIR_VERDICTS,
    "admit_foods": gq.FOOD_VERDICTS,
    "admit_reservations": gq.RESERVATION_VERDICTS,
    "guard_food_day_cap": gq.FOOD_DAY_CAP_VERDICTS,
    "guard_student_day_cap": gq.STUDENT_DAY_CAP_VERDICTS,
    "guard_student_one_reservation": gq.STUDENT_ONE_RESERVATION_VERDICTS,
    "admission_summary": gq.ADMISSION_SUMMARY,
}


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_guard_matches_sql(spark, odd, name):
    assert_same_rows(spark_rows(getattr(jobs, name)(spark, odd)), duckdb_rows(odd, SQL_CASES[name]))
