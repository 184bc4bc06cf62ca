"""Standing reservations and repaired tables: against SQL, a plain loop and their own promises."""

import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mealflow import jobs, schemas
from mealflow.operators import repair, repair_sql
from mealflow.sources.tables import read_table, table_path
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("job,sql", [
    (jobs.standing_reservations, repair_sql.STANDING_RESERVATIONS),
    (jobs.repair_stored_tables, repair_sql.REPAIRED_TABLE_COUNTS),
    (jobs.unify_food_names, repair_sql.UNIFIED_FOOD_NAMES),
    (jobs.bill_students, repair_sql.BILLS_PER_STUDENT_AND_MONTH),
], ids=["standing", "repair", "names", "bills"])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_sql(spark, request, scale, job, sql):
    data_dir = request.getfixturevalue(scale)
    assert_same_rows(spark_rows(job(spark, data_dir)), duckdb_rows(data_dir, sql))


def test_the_latest_event_decides_with_ties_and_null_times(spark):
    rng = random.Random(11)
    ids = [None, *range(12)]
    moves = [(rng.choice(ids), rng.choice(ids), rng.choice([None, 1, 2, 3])) for _ in range(60)]
    day = lambda n: None if n is None else f"2025-01-0{n} 12:00:00"
    transfers = spark.createDataFrame(
        [(a, b, day(t)) for a, b, t in moves], "srcreservationid bigint, dstreservationid bigint, t string"
    ).select("srcreservationid", "dstreservationid", F.col("t").cast("timestamp_ntz").alias("changed_at"))
    reservations = spark.createDataFrame([(i, 7, 7, None) for i in [*ids, *ids]], schemas.RESERVATIONS)
    gone = set()
    for own in ids[1:]:
        named = [(9 if t is None else t, a == own) for a, b, t in moves if None not in (a, b) and a != b and own in (a, b)]
        if named and (max(named)[0], True) in named:
            gone.add(own)
    assert gone and len(gone) < 12
    got = [r["id"] for r in repair.standing_reservations(reservations, transfers).collect()]
    assert Counter(got) == Counter({i: 2 for i in ids if i not in gone})


def test_repaired_copies_hold_what_they_promise(spark, odd):
    root = tempfile.mkdtemp(prefix="repair-") + "/run"
    tables = {name: read_table(spark, table_path(odd, name), name) for name in schemas.STORED}
    repair.repair_tables(tables, root)
    kept = {name: spark.read.parquet(f"{root}/{name}") for name in tables}
    for name, keys in repair.TABLE_KEYS.items():
        removed = spark.read.parquet(f"{root}/quarantine/{name}")
        assert_same_rows(spark_rows(kept[name]) + spark_rows(removed.drop("reason")), spark_rows(tables[name]))
        assert kept[name].dropna(subset=list(keys.key)).groupBy(*keys.key).count().where("count > 1").isEmpty()
        for column, (table, parent) in keys.references.items():
            known = kept[table].select(F.col(parent).alias(column))
            dangling = kept[name].dropna(subset=[column]).join(known, column, "left_anti")
            assert dangling.isEmpty()


def test_a_removed_reservation_takes_its_transfers_along(spark):
    # A reservation of an unknown student goes, and with it the transfer that names it.
    tables = {
        "students": spark.createDataFrame([(1, "a", "b"), (1, "c", "d"), (None, None, None)], schemas.STUDENTS),
        "foods": spark.createDataFrame([], schemas.FOODS),
        "reservations": spark.createDataFrame([(10, 1, None, None), (11, 2, None, None), (10, 1, None, None)], schemas.RESERVATIONS),
        "transfers": spark.createDataFrame([(10, 11, None), (10, None, None), (10, None, None)], schemas.TRANSFERS),
    }
    got = {tuple(r) for r in repair.repair_tables(tables, tempfile.mkdtemp(prefix="repair-") + "/run").collect()}
    assert got == {("students", 3, 0, 1, 2), ("foods", 0, 0, 0, 0), ("reservations", 3, 1, 1, 1), ("transfers", 3, 1, 0, 2)}


def test_a_hot_reference_is_split_over_tasks(spark):
    # One student holds most rows; the join of the flags must split that key.
    rows = spark.range(60_000).select(F.when(F.col("id") % 10 < 9, 1).otherwise(F.col("id")).alias("studentid"), "id")
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        known = repair.staged(spark.range(0, 60_000, 3).select(F.col("id").alias("studentid")), "known")
        flagged = repair.flag_unknown(repair.staged(rows.repartition(8), "rows"), {"studentid": known}, "unknown")
        flagged.collect()
        assert "skew=true" in flagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
