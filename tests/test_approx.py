"""Estimates stay inside their stated bounds, checked against exact answers."""

import math

import pytest

from mealflow import jobs
from tests.compare import duckdb_rows

EXACT_STUDENTS_PER_DAY = """
SELECT CAST(f.served_at AS DATE) AS day, count(DISTINCT r.studentid) AS n
FROM foods f JOIN reservations r ON f.id = r.foodid WHERE f.served_at IS NOT NULL GROUP BY 1
"""

LEAD_HOURS = """
SELECT f.name, date_diff('second', r.reserved_at, f.served_at) / 3600.0 AS lead
FROM foods f JOIN reservations r ON f.id = r.foodid
WHERE f.served_at IS NOT NULL AND r.reserved_at IS NOT NULL AND f.name IS NOT NULL
"""

STUDENT_COUNTS = "SELECT studentid, count(*) FROM reservations WHERE studentid IS NOT NULL GROUP BY 1"


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_students_per_day_within_five_percent(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    exact = dict(duckdb_rows(data_dir, EXACT_STUDENTS_PER_DAY))
    got = {r["day"]: r["distinct_students"] for r in jobs.approx_students_per_day(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n, (day, n, got[day])


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_lead_time_quantiles_within_rank_error(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    leads = {}
    for name, lead in duckdb_rows(data_dir, LEAD_HOURS):
        leads.setdefault(name, []).append(float(lead))
    result = jobs.approx_lead_time_quantiles(spark, data_dir).collect()
    assert {r["food_name"] for r in result} == set(leads)
    for r in result:
        values = sorted(leads[r["food_name"]])
        n = len(values)
        assert r["pairs"] == n
        slack = max(1, 0.01 * n)
        for q, estimate in ((0.5, r["median_lead_hours"]), (0.9, r["p90_lead_hours"])):
            positions = [i + 1 for i, v in enumerate(values) if math.isclose(v, estimate, abs_tol=1e-9)]
            assert positions, (r["food_name"], estimate)
            assert min(abs(p - q * n) for p in positions) <= slack + 1


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_top_students_within_bounds(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    counts = dict(duckdb_rows(data_dir, STUDENT_COUNTS))
    total = sum(counts.values())
    got = {r["studentid"]: r["estimated_count"] for r in jobs.approx_top_students(spark, data_dir).collect()}
    must = {s for s, c in counts.items() if c >= 0.01 * total}
    assert must <= set(got)
    for s, est in got.items():
        assert counts[s] >= 0.9 * 0.01 * total
        assert abs(est - counts[s]) <= 0.001 * total
