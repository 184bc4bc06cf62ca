"""Tables stored as folders of several files, and small inputs at their edges."""

import datetime as dt

from mealflow import jobs
from mealflow.operators import approx, reports
from mealflow.sources.tables import read_stream
from tests.compare import assert_same_rows, spark_rows
from tests.fixture_tables import frames


def test_a_stream_reads_a_folder_that_is_named_like_a_file(spark, odd, tmp_path):
    requests = spark.read.parquet(f"{odd}/reservation_requests.parquet")
    path = str(tmp_path / "reservation_requests.parquet")
    requests.repartition(3).write.parquet(path)
    query = (
        read_stream(spark, path, "reservation_requests").writeStream.format("memory").queryName("folder_rows")
        .option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    assert spark.table("folder_rows").count() == requests.count()


def test_stream_job_on_tables_stored_as_folders(spark, odd, tmp_path):
    for name in ("reservation_requests", "foods", "reservations"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    got = spark_rows(jobs.stream_dedup_requests(spark, str(tmp_path)))
    assert {r[1] for r in got} == {r[1] for r in spark_rows(jobs.stream_dedup_requests(spark, odd))}


def test_summary_of_an_empty_menu_has_no_days(spark, tmp_path):
    tables, _, _ = frames(spark)
    for name, table in tables.items():
        table.where("false" if name == "foods" else "true").write.parquet(str(tmp_path / f"{name}.parquet"))
    assert jobs.daily_summary(spark, str(tmp_path)).collect() == []


def test_top_students_keep_large_ids_exact_beside_nulls(spark):
    large = 9007199254740993  # no floating-point number equals it
    rows = spark.createDataFrame([(large,), (None,), (large,), (None,)], "studentid BIGINT").coalesce(1)
    assert [tuple(r) for r in approx.approx_top_students(rows).collect()] == [(large, 2)]


def test_remaining_inventory_counts_one_day_of_reservations(spark):
    tables, _, _ = frames(spark)
    got = spark_rows(reports.remaining_inventory_for_day(tables["foods"], tables["reservations"], dt.date(2024, 1, 14)))
    assert_same_rows(got, [("Soup", 499), ("Soup", 599), ("Rice", -1), ("Salad", 700), ("Stew", None)])
