"""The nightly load: published summaries, refusals, and runs that stop and start again."""

import tempfile

import pytest
from pyspark.sql import functions as F

from mealflow import jobs, schemas
from mealflow.operators import guards, reports
from mealflow.plans import ingest, layout, nightly, nightly_sql
from mealflow.sources.tables import SchemaMismatch, read_batch, read_table, table_path
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_summaries_match_sql(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    assert_same_rows(spark_rows(jobs.nightly_load(spark, data_dir)), duckdb_rows(data_dir, nightly_sql.SUMMARIES_OF_CHANGED_DAYS))


class Stopped(Exception):
    """Stands for a lost driver."""




def test_a_load_stopped_at_any_step_stores_each_row_once(spark, odd, monkeypatch):
    root = tempfile.mkdtemp(prefix="nightly-")
    batches = {name: read_batch(spark, table_path(odd, name), name) for name in schemas.INCOMING}
    stored = {name: read_table(spark, table_path(odd, name), name) for name in schemas.STORED}
    for name, rows in stored.items():
        ingest.create_table(rows, f"{root}/{name}", name)
    # Stop after one batch, after three, after the changed days and after publishing.
    for module, step, calls in [(ingest, "guarded_append", 1), (ingest, "guarded_append", 3), (layout, "write_table", 1), (layout, "publish_by_day", 1)]:
        plain, left = getattr(module, step), [calls]

        def stop_after(*args, plain=plain, left=left, **kwargs):
            done = plain(*args, **kwargs)
            left[0] -= 1
            if left[0] == 0:
                raise Stopped
            return done

        with monkeypatch.context() as patch:
            patch.setattr(module, step, stop_after)
            with pytest.raises(Stopped):
                nightly.nightly_load(batches, root, "n1")
    published = spark_rows(nightly.nightly_load(batches, root, "n1"))
    for batch_name, batch in batches.items():
        name = schemas.TARGET_OF[batch_name]
        verdicts = guards.admit(name, stored[name], batch)
        accepted = verdicts.where("violation IS NULL").drop("seq", "violation", "message")
        assert_same_rows(spark_rows(ingest.read_stored(spark, f"{root}/{name}", name)), spark_rows(stored[name]) + spark_rows(accepted))
        quarantined = spark.read.parquet(f"{root}/quarantine/{name}/batch=n1")
        assert_same_rows(spark_rows(quarantined), spark_rows(verdicts.where("violation IS NOT NULL")))
    assert_same_rows(published, duckdb_rows(odd, nightly_sql.SUMMARIES_OF_CHANGED_DAYS))
    everything = reports.daily_summary(ingest.read_stored(spark, f"{root}/foods", "foods"), ingest.read_stored(spark, f"{root}/reservations", "reservations"))
    whole = set(spark_rows(everything))
    assert published and set(published) <= whole


def test_a_second_load_leaves_other_days_as_they_were(spark, odd):
    root = tempfile.mkdtemp(prefix="nightly-")
    empty = {name: spark.createDataFrame([], schema) for name, schema in schemas.INCOMING.items()}
    for name, schema in schemas.STORED.items():
        ingest.create_table(spark.createDataFrame([], schema), f"{root}/{name}", name)

    def offers(seq, *days):
        rows = spark.createDataFrame([(seq + n, seq + n, "soup", day, "2.50", 600) for n, day in enumerate(days)],
                                     "seq bigint, id bigint, name string, at string, price string, inventory int")
        return {**empty, "food_offers": rows.select("seq", "id", "name", F.col("at").cast("timestamp_ntz").alias("served_at"),
                                                    F.col("price").cast("decimal(12,2)").alias("price"), "inventory")}

    assert nightly.nightly_load(empty, root, "n0").count() == 0
    assert nightly.nightly_load(offers(1, "2025-01-01 12:00:00", "2025-01-02 12:00:00"), root, "n1").count() == 2
    untouched = spark.read.format("binaryFile").load(f"{root}/daily_summary/day=2025-01-01").select("path", "modificationTime")
    before = spark_rows(untouched)
    second = nightly.nightly_load(offers(5, "2025-01-02 18:00:00"), root, "n2").collect()
    assert [(str(r["day"]), r["foods_served"]) for r in second] == [("2025-01-02", 2)]
    assert spark_rows(untouched) == before
    assert layout.read_published(spark, f"{root}/daily_summary").count() == 2


def test_a_batch_that_does_not_conform_stops_the_load_before_anything_is_stored(spark, odd):
    root = tempfile.mkdtemp(prefix="nightly-")
    batches = {name: read_batch(spark, table_path(odd, name), name) for name in schemas.INCOMING}
    batches["transfer_requests"] = batches["transfer_requests"].withColumn("seq", F.col("seq").cast("string"))
    with pytest.raises(SchemaMismatch, match="transfer_requests"):
        nightly.nightly_load(batches, root, "n1")
    assert all(ingest.batch_folders(spark, f"{root}/{name}") == [] for name in schemas.STORED)


def test_ingest_appends_in_place_to_a_named_folder(spark, odd):
    root = tempfile.mkdtemp(prefix="ingest-")
    first = spark_rows(jobs.ingest_foods(spark, odd, root=root))
    size = ingest.read_stored(spark, f"{root}/foods", "foods").count()
    assert_same_rows(spark_rows(jobs.ingest_foods(spark, odd, root=root)), first)
    assert ingest.read_stored(spark, f"{root}/foods", "foods").count() == size
