"""Late requests when arrival numbers lie far apart, and hot keys of the audits."""

import datetime as dt
import random

from mealflow import schemas
from mealflow.operators import arrivals, audits


def test_wide_gaps_in_seq_leave_few_ranges(spark):
    # Made-up requests whose arrival numbers are up to a billion apart.
    rng = random.Random(2)
    start = dt.datetime(2025, 5, 1)
    seqs = sorted(rng.sample(range(5_000 * 10**9), 5_000))
    rows = [(s, i, 1, 1, start + dt.timedelta(minutes=i - rng.choice([0, 0, 50, 90]))) for i, s in enumerate(seqs)]
    requests = spark.createDataFrame(rows, schemas.RESERVATION_REQUESTS).repartition(5)
    assert arrivals.in_ranges(requests).select("__range").distinct().count() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
    mark, expected = None, {}
    for seq, _, _, _, at in rows:
        if mark and at < mark - dt.timedelta(hours=1):
            expected[seq] = mark
        mark = max(mark or at, at)
    assert expected and {r["seq"]: r["high_mark"] for r in arrivals.late_requests(requests).collect()} == expected


def test_a_busy_student_is_split_when_orphans_are_searched(spark):
    # One unknown student holds most reservations.
    rows = spark.range(60_000).selectExpr(
        "id", "IF(id % 10 < 9, -1, id) AS studentid", "id % 5 AS foodid", "CAST(NULL AS TIMESTAMP_NTZ) AS reserved_at")
    students = spark.range(60_000).selectExpr("id AS studentid")
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        orphans = audits.orphan_reservations(rows.repartition(8), students, spark.range(5))
        assert len(orphans.collect()) == 54_000
        assert "skew=true" in orphans._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
