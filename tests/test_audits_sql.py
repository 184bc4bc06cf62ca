"""Audits and written copies equal their plain-SQL statements."""

import pytest

from mealflow import jobs
from mealflow.operators import audits_sql as a
from mealflow.operators import reports_sql as r
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (jobs.audit_duplicate_students, a.DUPLICATE_STUDENTS),
    (jobs.audit_student_total_cap, a.STUDENTS_OVER_TOTAL_CAP),
    (jobs.audit_food_slot_cap, a.SERVING_TIMES_OVER_CAP),
    (jobs.audit_student_slot_cap, a.STUDENT_TIMES_OVER_CAP),
    (jobs.audit_low_inventory_foods, a.LOW_INVENTORY_FOODS),
    (jobs.audit_food_day_cap, a.SERVING_DAYS_OVER_CAP),
    (jobs.audit_student_day_cap, a.STUDENT_DAYS_OVER_CAP),
    (jobs.orphan_reservations, a.ORPHAN_RESERVATIONS),
    (jobs.orphan_transfers, a.ORPHAN_TRANSFERS),
    (jobs.duplicate_reservation_rows, a.DUPLICATE_RESERVATION_ROWS),
    (jobs.food_name_variants, a.FOOD_NAME_VARIANTS),
    (jobs.integrity_summary, a.INTEGRITY_SUMMARY),
    (jobs.clean_reservations, a.DISTINCT_RESERVATIONS),
    (jobs.daily_summary, r.DAILY_SUMMARY),
    (jobs.cluster_students, "SELECT * FROM students"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_audit_matches_sql(spark, request, scale, job, sql):
    data_dir = request.getfixturevalue(scale)
    assert_same_rows(spark_rows(job(spark, data_dir)), duckdb_rows(data_dir, sql))
