"""Rebooked meals: against SQL, within every food's stock, and moved once however often a run is repeated."""

import datetime as dt
import tempfile
from collections import Counter

import pytest

from mealflow import jobs, schemas
from mealflow.operators import repair
from mealflow.operators.rebooking_sql import SURPLUS_RESERVATIONS
from mealflow.plans import ingest, rebooking
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_surplus_reservations_match_sql(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    root = tempfile.mkdtemp(prefix="rebooking-")
    got = spark_rows(jobs.rebook_oversold_meals(spark, data_dir, root=root))
    assert_same_rows([r[:5] for r in got], duckdb_rows(data_dir, SURPLUS_RESERVATIONS))
    assert all((r[5] is not None) == r[4] for r in got)
    added = ingest.read_appended(spark, f"{root}/reservations", "reservations", "rebooking")
    moves = ingest.read_appended(spark, f"{root}/transfers", "transfers", "rebooking")
    assert added.count() == added.select("id").distinct().count() == moves.count() == sum(r[4] for r in got)
    known = ingest.read_stored(spark, f"{root}/reservations", "reservations", excluding="rebooking")
    assert added.join(known, "id", "left_semi").isEmpty()


def test_repeated_runs_move_nothing_twice(spark):
    # Made-up menu: one crowded food, two with portions left, one of another day, one listed in two ways.
    noon = dt.datetime(2025, 3, 3, 12)
    menu = [(1, "a", noon, None, 3), (2, "b", noon, None, 2), (3, "c", noon, None, 1), (3, "c", noon, None, 1),
            (4, "d", noon + dt.timedelta(days=1), None, 9), (5, "e", noon, None, 9), (5, "f", noon, None, 9), (6, "g", noon, None, -2)]
    foods = spark.createDataFrame(menu, schemas.STORED["foods"])
    # Eight reservations for three portions; the transfer without a time brought one of them there.
    booked = [(i, 100 + i, 1, noon - dt.timedelta(hours=i)) for i in range(1, 8)] + [(8, None, 1, None), (9, 109, 6, noon)]
    root = tempfile.mkdtemp(prefix="rebooking-")
    ingest.create_table(spark.createDataFrame(booked, schemas.STORED["reservations"]), f"{root}/reservations", "reservations")
    ingest.create_table(spark.createDataFrame([(50, 4, None)], schemas.STORED["transfers"]), f"{root}/transfers", "transfers")

    first = spark_rows(rebooking.rebook_oversold_meals(foods, root, "monday"))
    assert {r[0]: r[4] for r in first} == {4: True, 3: True, 2: True, 1: False, 9: False, 8: False}
    assert Counter(r[5] for r in first if r[4]) == {2: 2, 3: 1}

    def standing():
        tables = [ingest.read_stored(spark, f"{root}/{t}", t) for t in ("reservations", "transfers")]
        return spark_rows(repair.standing_reservations(*tables))

    after = standing()
    assert Counter(r[2] for r in after) == {1: 5, 2: 2, 3: 1, 6: 1}
    assert min(r[0] for r in after if r[2] in (2, 3)) == 51
    assert_same_rows(spark_rows(rebooking.rebook_oversold_meals(foods, root, "monday")), first)
    assert_same_rows(standing(), after)
    again = spark_rows(rebooking.rebook_oversold_meals(foods, root, "tuesday"))
    assert {r[0]: r[4] for r in again} == {1: False, 9: False, 8: False}
    assert_same_rows(standing(), after)
