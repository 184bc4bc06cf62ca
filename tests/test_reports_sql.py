"""Each report equals its plain-SQL statement run in DuckDB, on the full tables."""

import pytest

from mealflow import jobs
from mealflow.operators import reports_sql as q
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (jobs.reservation_counts, q.RESERVATION_COUNTS_ON_LATEST_DAY, False),
    (jobs.daily_roster, q.DAILY_ROSTER_ON_LATEST_DAY, False),
    (jobs.recent_transfers, q.TEN_RECENT_TRANSFERS, True),
    (jobs.daily_revenue, q.DAILY_REVENUE_ON_LATEST_DAY, False),
    (jobs.student_lookup, q.STUDENT_1001, False),
    (jobs.duplicate_transfer_pairs, q.DUPLICATE_TRANSFER_PAIRS, False),
    (jobs.reservation_counts_by_day, q.RESERVATION_COUNTS_BY_DAY, False),
    (jobs.revenue_by_day, q.REVENUE_BY_DAY, False),
    (jobs.revenue_by_month, q.REVENUE_BY_MONTH, False),
    (jobs.top_foods_by_month, q.TOP_THREE_FOODS_BY_MONTH, False),
    (jobs.student_spend, q.STUDENT_SPEND, False),
    (jobs.food_fill_rate, q.FOOD_FILL_RATE, False),
    (jobs.oversold_foods, q.OVERSOLD_FOODS, False),
    (jobs.unreserved_portions_by_day, q.UNRESERVED_PORTIONS_BY_DAY, False),
    (jobs.transfer_activity_by_student, q.TRANSFER_ACTIVITY_BY_STUDENT, False),
    (jobs.cross_student_transfers, q.CROSS_STUDENT_TRANSFERS, False),
    (jobs.late_reservations, q.LATE_RESERVATIONS, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_report_matches_sql(spark, request, scale, job, sql, ordered):
    data_dir = request.getfixturevalue(scale)
    assert_same_rows(spark_rows(job(spark, data_dir)), duckdb_rows(data_dir, sql), ordered)
