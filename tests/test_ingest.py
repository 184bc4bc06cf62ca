"""Guarded appends: verdicts, appended and quarantined rows, raise mode and reruns."""

import tempfile

import pytest
from pyspark.sql import functions as F

from mealflow.operators import guards
from mealflow.plans import ingest
from mealflow.sources.tables import SchemaMismatch, read_batch, read_table, table_path
from tests.compare import assert_same_rows, spark_rows


def _setup(spark, data_dir, table, batch_name):
    root = tempfile.mkdtemp(prefix="ingest-")
    stored = read_table(spark, table_path(data_dir, table), table)
    ingest.create_table(stored, f"{root}/{table}", table)
    batch = read_batch(spark, table_path(data_dir, batch_name), batch_name)
    paths = (f"{root}/{table}", f"{root}/q", f"{root}/v")
    return stored, batch, paths


@pytest.mark.parametrize("table,batch_name", [
    ("students", "student_signups"), ("foods", "food_offers"),
    ("reservations", "reservation_requests"), ("transfers", "transfer_requests")])
def test_quarantine_appends_accepted_once(spark, odd, table, batch_name):
    stored, batch, (target, quarantine, staging) = _setup(spark, odd, table, batch_name)
    verdicts = ingest.guarded_append(batch, table, target, quarantine, staging, "b1")
    assert_same_rows(spark_rows(verdicts), spark_rows(guards.admit(table, stored, batch)))
    accepted = verdicts.where(F.col("violation").isNull()).drop("seq", "violation", "message")
    expected = spark_rows(stored) + spark_rows(accepted)
    assert_same_rows(spark_rows(ingest.read_stored(spark, target, table)), expected)
    rejected = verdicts.where(F.col("violation").isNotNull())
    assert_same_rows(spark_rows(spark.read.parquet(quarantine + "/batch=b1")), spark_rows(rejected))
    # a rerun of the same batch leaves each accepted row stored once
    again = ingest.guarded_append(batch, table, target, quarantine, staging, "b1")
    assert_same_rows(spark_rows(again), spark_rows(verdicts))
    assert_same_rows(spark_rows(ingest.read_stored(spark, target, table)), expected)


def test_rerun_after_stop_between_verdicts_and_append(spark, odd):
    stored, batch, (target, quarantine, staging) = _setup(spark, odd, "reservations", "reservation_requests")
    # the first run stopped after staging its verdicts, before appending
    guards.admit("reservations", stored, batch).write.parquet(staging + "/batch=b7")
    verdicts = ingest.guarded_append(batch, "reservations", target, quarantine, staging, "b7")
    accepted = verdicts.where(F.col("violation").isNull()).drop("seq", "violation", "message")
    assert_same_rows(spark_rows(ingest.read_stored(spark, target, "reservations")),
                     spark_rows(stored) + spark_rows(accepted))


def test_raise_mode_writes_nothing_when_a_row_is_rejected(spark, odd):
    stored, batch, (target, quarantine, staging) = _setup(spark, odd, "foods", "food_offers")
    first = guards.admit("foods", stored, batch).where("violation IS NOT NULL").agg(F.min("seq")).first()[0]
    with pytest.raises(ingest.RejectedBatch, match=f"seq {first} "):
        ingest.guarded_append(batch, "foods", target, quarantine, staging, "b2", mode="raise")
    assert len(ingest.batch_folders(spark, target)) == 1
    assert ingest.batch_folders(spark, quarantine) == []
    assert_same_rows(spark_rows(ingest.read_stored(spark, target, "foods")), spark_rows(stored))


def test_a_corrected_batch_is_accepted_under_the_id_of_a_refused_one(spark, odd):
    stored, batch, (target, quarantine, staging) = _setup(spark, odd, "foods", "food_offers")
    with pytest.raises(ingest.RejectedBatch):
        ingest.guarded_append(batch, "foods", target, quarantine, staging, "b4", mode="raise")
    assert ingest.batch_folders(spark, staging) == []
    clean = guards.admit("foods", stored, batch).where("violation IS NULL").drop("violation", "message")
    ingest.guarded_append(clean, "foods", target, quarantine, staging, "b4", mode="raise")
    assert ingest.read_stored(spark, target, "foods").count() == stored.count() + clean.count()


def test_another_batch_under_a_used_id_is_refused(spark, odd):
    _, batch, (target, quarantine, staging) = _setup(spark, odd, "students", "student_signups")
    ingest.guarded_append(batch.where("seq % 2 = 0"), "students", target, quarantine, staging, "b5")
    before = ingest.read_stored(spark, target, "students").count()
    with pytest.raises(ingest.BatchIdTaken, match="b5"):
        ingest.guarded_append(batch.where("seq % 2 = 1"), "students", target, quarantine, staging, "b5")
    assert ingest.read_stored(spark, target, "students").count() == before


def test_raise_mode_appends_a_clean_batch(spark, odd):
    stored, batch, (target, quarantine, staging) = _setup(spark, odd, "students", "student_signups")
    clean = guards.admit("students", stored, batch).where("violation IS NULL").drop("violation", "message")
    verdicts = ingest.guarded_append(clean, "students", target, quarantine, staging, "b3", mode="raise")
    assert verdicts.where("violation IS NOT NULL").count() == 0
    assert ingest.read_stored(spark, target, "students").count() == stored.count() + clean.count()


def test_a_batch_that_does_not_conform_is_refused(spark, tmp_path):
    # Made-up batches: one with seq stored as text, one missing its name columns.
    bad = spark.createDataFrame([("1", 5, "a", "b")], "seq string, studentid bigint, first_name string, last_name string")
    bad.write.parquet(str(tmp_path / "student_signups.parquet"))
    with pytest.raises(SchemaMismatch, match="seq"):
        read_batch(spark, str(tmp_path / "student_signups.parquet"), "student_signups")
    missing = spark.createDataFrame([(1, 5)], "seq bigint, studentid bigint")
    missing.write.parquet(str(tmp_path / "short.parquet"))
    with pytest.raises(SchemaMismatch, match="first_name"):
        read_batch(spark, str(tmp_path / "short.parquet"), "student_signups")
