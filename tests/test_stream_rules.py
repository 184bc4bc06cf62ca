"""Released transfers, live verdict counts and the nested rules on streams, across cuts and restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from mealflow import schemas
from mealflow.operators import guards
from mealflow.sources.tables import read_batch, read_stream, read_table, table_path
from mealflow.streaming import common, streams_sql
from mealflow.streaming import guards as stream_guards
from mealflow.streaming import transfers as stream_transfers
from mealflow.streaming.common import run_available
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.test_streaming import _chunks, _deliver


@pytest.mark.parametrize("ahead", ["transfer_requests", "reservation_requests"])
def test_transfers_are_released_once_whichever_stream_runs_ahead(spark, odd, ahead):
    root = tempfile.mkdtemp(prefix="release-")
    folders = {name: tempfile.mkdtemp(prefix="arrivals-") for name in ("transfer_requests", "reservation_requests")}
    chunks = {name: _chunks(table_path(odd, name), 2) for name in folders}

    def run():
        streams = {name: read_stream(spark, folder, name, max_files_per_trigger=1) for name, folder in folders.items()}
        stored = read_stream(spark, table_path(odd, "reservations"), "reservations")
        run_available(stream_transfers.start_release_stream(
            streams["transfer_requests"], [stored, streams["reservation_requests"]], root))

    behind = next(name for name in folders if name != ahead)
    _deliver(chunks[ahead], folders[ahead], 0)
    _deliver(chunks[behind][:1], folders[behind], 0)
    run()
    early = stream_transfers.read_released(spark, root).count()
    _deliver(chunks[behind][1:], folders[behind], 1)
    run()  # a new query on the same checkpoint
    released = spark_rows(stream_transfers.read_released(spark, root))
    assert early < len(released)
    assert_same_rows(released, duckdb_rows(odd, streams_sql.RELEASED_TRANSFERS))


def test_live_verdict_counts_survive_a_restart(spark, odd):
    root = tempfile.mkdtemp(prefix="verdicts-")
    folders = {name: tempfile.mkdtemp(prefix="arrivals-") for name in schemas.INCOMING}
    stored = {name: read_table(spark, table_path(odd, name), name) for name in schemas.STORED}
    assert {r["row_count"] for r in stream_guards.read_admission_summary(spark, root).collect()} == {0}
    for part in range(2):
        for name, folder in folders.items():
            _deliver(_chunks(table_path(odd, name), 2)[part : part + 1], folder, part)
        streams = {name: read_stream(spark, folder, name) for name, folder in folders.items()}
        for query in stream_guards.start_admission_streams(streams, stored, root):
            run_available(query)
    assert_same_rows(spark_rows(stream_guards.read_admission_summary(spark, root)), duckdb_rows(odd, streams_sql.VERDICT_COUNTS))


def test_nested_rules_keep_microseconds_and_gather_their_log(spark, monkeypatch):
    # Made-up requests: one new student sends most of them, at times that differ by microseconds.
    monkeypatch.setattr(common, "GATHER_EVERY", 2)
    folder, root = tempfile.mkdtemp(prefix="arrivals-"), tempfile.mkdtemp(prefix="nested-")
    requests = spark.range(60).select(
        F.col("id").alias("seq"), "id", F.when(F.col("id") % 3 > 0, 5).otherwise(F.col("id") % 9).cast("long").alias("studentid"),
        F.lit(1).cast("long").alias("foodid"),
        F.concat(F.lit("2025-05-01 10:00:00.00000"), F.floor(F.col("id") / 20)).cast("timestamp_ntz").alias("reserved_at"))
    requests.coalesce(1).write.parquet(folder + "/all")
    part = next(name for name in os.listdir(folder + "/all") if name.startswith("part"))
    batch = read_batch(spark, f"{folder}/all/{part}", "reservation_requests")
    stored = spark.createDataFrame([(1, 3, 1, None)], schemas.RESERVATIONS)
    arrivals = tempfile.mkdtemp(prefix="arrivals-")
    _deliver(_chunks(f"{folder}/all/{part}", 6), arrivals, 0)
    run_available(stream_guards.start_guard_stream(
        read_stream(spark, arrivals, "reservation_requests", max_files_per_trigger=1), "reservations", stored, root))
    verdicts = stream_guards.read_verdicts(spark, root, batch.schema)
    assert_same_rows(spark_rows(verdicts), spark_rows(guards.admit("reservations", stored, batch)))
    assert {r["reserved_at"].microsecond for r in verdicts.collect()} == {0, 1, 2}
    assert pq.read_table(f"{root}/accepted/before=4").num_rows > 0
