"""A student holding a third of all requests and stored rows: every verdict
still equals inserting rows one at a time."""

import datetime as dt
import random

from mealflow import schemas
from mealflow.operators import guards
from tests.models import insert_one_at_a_time, key_of


def test_hot_student_verdicts(spark):
    # Made-up rows: student 1001 sends a third of 30,000 requests, often at the
    # same few times; other students are spread thin; some keys are NULL.
    rng = random.Random(11)
    times = [dt.datetime(2025, 5, 1) + dt.timedelta(hours=h) for h in range(48)] + [None]

    def student():
        return 1001 if rng.random() < 1 / 3 else (None if rng.random() < 0.02 else rng.randrange(2000, 9000))

    stored = [(i, 1001 if i % 3 == 0 else rng.randrange(2000, 9000), 1, rng.choice(times[:5]))
              for i in range(3000)]
    requests = [(seq, 100000 + seq, student(), 1, rng.choice(times[:8] if rng.random() < 0.5 else times))
                for seq in rng.sample(range(1, 10**6), 30000)]
    existing = spark.createDataFrame(stored, schemas.RESERVATIONS)
    batch = spark.createDataFrame(requests, schemas.RESERVATION_REQUESTS).repartition(8)
    got = {r["seq"]: r["violation"] for r in guards.admit_reservations(existing, batch).collect()}
    names = ["seq", "id", "studentid", "foodid", "reserved_at"]
    expected = insert_one_at_a_time(
        [dict(zip(names[1:], r)) for r in stored],
        [dict(zip(names, r)) for r in requests],
        quotas=[("student_slot_cap", key_of("studentid", "reserved_at"), 2),
                ("student_total_cap", key_of("studentid"), 2)],
    )
    assert got == expected
    assert sum(v is None for v in got.values()) > 100
