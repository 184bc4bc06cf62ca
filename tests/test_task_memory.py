"""No task holds what grows with a busy student, or with all the rows that came before."""

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from mealflow import jobs, schemas
from mealflow.operators import audits, billing, guards, reports
from mealflow.plans import nightly
from mealflow.sources.tables import read_stream, read_table, table_path
from mealflow.streaming import transfers as stream_transfers
from mealflow.streaming.common import run_available


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _tables(spark, folder, *names):
    return [read_table(spark, table_path(folder, name), name) for name in names]


def test_waiting_transfers_take_no_state(spark, sf0001):
    transfers, stored, requested = (
        read_stream(spark, table_path(sf0001, name), name) for name in ("transfer_requests", "reservations", "reservation_requests"))
    query = stream_transfers.start_release_stream(transfers, [stored, requested], tempfile.mkdtemp(prefix="release-"))
    run_available(query)
    assert query.recentProgress
    assert all(not progress["stateOperators"] for progress in query.recentProgress)


def test_reservations_are_not_sorted_by_student(spark, sf0001):
    students, foods, reservations = _tables(spark, sf0001, "students", "foods", "reservations")
    for joined in (audits.orphan_reservations(reservations, students, foods),
                   reports.student_foods(students, reservations, foods),
                   billing.judged_meals(reservations, students, foods)):
        assert "ShuffledHashJoin [studentid" in _plan(joined)


def test_daily_summaries_do_not_sort_reservations(spark, sf0001):
    foods, reservations = _tables(spark, sf0001, "foods", "reservations")
    days = foods.select(F.to_date("served_at").alias("day")).distinct()
    for summary in (reports.daily_summary(foods, reservations), nightly.summaries_of_days(foods, reservations, days)):
        plan = _plan(summary)
        assert "ShuffledHashJoin [foodid" in plan
        assert not re.search(r"Join \[foodid.*LeftSemi", plan)


@pytest.mark.parametrize("job", ["student_spend", "daily_summary", "guard_student_day_cap"])
def test_small_groups_are_shuffled_before_they_are_counted(spark, sf0001, job):
    if job == "guard_student_day_cap":
        plan = _plan(jobs.guard_student_day_cap(spark, sf0001))
    else:
        foods, reservations = _tables(spark, sf0001, "foods", "reservations")
        plan = _plan(reports.student_spend(reservations, foods) if job == "student_spend" else reports.daily_summary(foods, reservations))
    assert "REPARTITION_BY_NUM" in plan


def test_totals_stand_in_for_stored_times_that_a_batch_does_not_have(spark):
    # Made-up rows: student 1 holds two stored reservations at times that no request names.
    requests = spark.sql("""SELECT seq, seq AS id, studentid, 1L AS foodid, TIMESTAMP_NTZ'2025-05-01 12:00:00' AS reserved_at
        FROM VALUES (1L, 1L), (2L, 2L), (3L, 2L), (4L, 2L) AS t(seq, studentid)""")
    requests = requests.select(*[f.name for f in schemas.RESERVATION_REQUESTS.fields])
    counts = spark.createDataFrame([], "studentid bigint, reserved_at timestamp_ntz, __stored bigint")
    totals = spark.createDataFrame([(1, 2)], "studentid bigint, __stored bigint")
    judged = guards.judge_with_counts(requests, *guards.table_rules("reservations"), counts, totals)
    assert {r["seq"]: r["violation"] for r in judged.collect()} == {1: "student_total_cap", 2: None, 3: None, 4: "student_slot_cap"}
