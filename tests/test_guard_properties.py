"""Random small batches: the rules equal inserting rows one at a time, and
splitting a batch anywhere changes no verdict."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mealflow import schemas
from mealflow.operators import guards
from tests.models import insert_one_at_a_time, key_of

TIMES = [dt.datetime(2025, 1, 1, 12), dt.datetime(2025, 1, 1, 18), dt.datetime(2025, 1, 2, 12), None]
students = st.one_of(st.none(), st.integers(1, 4))
times = st.sampled_from(TIMES)
stored_rows = st.lists(st.tuples(st.integers(1, 50), students, st.integers(1, 3), times), max_size=8)
incoming_rows = st.lists(st.tuples(st.integers(1, 50), students, st.integers(1, 3), times), min_size=1, max_size=14)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frames(spark, stored, incoming):
    existing = spark.createDataFrame(stored, schemas.RESERVATIONS)
    # seq values are shuffled arrival positions, so arrival order differs from row order
    seqs = list(range(len(incoming), 0, -1))
    batch = spark.createDataFrame([(s, *r) for s, r in zip(seqs, incoming)], schemas.RESERVATION_REQUESTS)
    return existing, batch


def _dicts(rows, names):
    return [dict(zip(names, r)) for r in rows]


@SETTINGS
@given(stored=stored_rows, incoming=incoming_rows, slot_cap=st.integers(1, 3), total_cap=st.integers(1, 3))
def test_nested_rules_equal_one_at_a_time(spark, stored, incoming, slot_cap, total_cap):
    if slot_cap > total_cap:
        slot_cap, total_cap = total_cap, slot_cap
    existing, batch = _frames(spark, stored, incoming)
    got = {r["seq"]: r["violation"] for r in guards.admit_reservations(existing, batch, slot_cap, total_cap).collect()}
    model = insert_one_at_a_time(
        _dicts(stored, ["id", "studentid", "foodid", "reserved_at"]),
        _dicts([r for r in batch.collect()], batch.columns),
        quotas=[("student_slot_cap", key_of("studentid", "reserved_at"), slot_cap),
                ("student_total_cap", key_of("studentid"), total_cap)],
    )
    assert got == model


@SETTINGS
@given(stored=stored_rows, incoming=incoming_rows, cap=st.integers(1, 3), by_day=st.booleans())
def test_single_rule_equals_one_at_a_time(spark, stored, incoming, cap, by_day):
    existing, batch = _frames(spark, stored, incoming)
    got = {r["seq"]: r["violation"] for r in guards.guard_student_slot_cap(existing, batch, cap, by_day).collect()}
    transform = (lambda parts: (parts[0], parts[1].date())) if by_day else None
    model = insert_one_at_a_time(
        _dicts(stored, ["id", "studentid", "foodid", "reserved_at"]),
        _dicts([r for r in batch.collect()], batch.columns),
        quotas=[("student_slot_cap", key_of("studentid", "reserved_at", transform=transform), cap)],
    )
    assert got == model


@SETTINGS
@given(stored=stored_rows, incoming=incoming_rows, cut=st.integers(0, 14))
def test_splitting_a_batch_changes_no_verdict(spark, stored, incoming, cut):
    existing, batch = _frames(spark, stored, incoming)
    whole = {r["seq"]: r["violation"] for r in guards.admit_reservations(existing, batch).collect()}
    first = batch.where(F.col("seq") <= cut)
    second = batch.where(F.col("seq") > cut)
    first_verdicts = guards.admit_reservations(existing, first)
    accepted = first_verdicts.where(F.col("violation").isNull()).drop("seq", "violation", "message")
    second_verdicts = guards.admit_reservations(existing.unionByName(accepted), second)
    parts = {r["seq"]: r["violation"] for r in first_verdicts.unionByName(second_verdicts).collect()}
    assert parts == whole
