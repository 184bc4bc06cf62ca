"""The archive of past meals: against SQL, and no link between archived and live rows."""

import tempfile

import pytest
from pyspark.sql import functions as F

from mealflow import jobs
from mealflow.operators import archive
from mealflow.operators.archive_sql import ARCHIVED_RESERVATIONS
from mealflow.sources.tables import read_table, table_path
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_archive_and_live_tables(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    root = tempfile.mkdtemp(prefix="archive-")
    for _ in range(2 if scale == "odd" else 1):  # a repeated run stores each row once
        archived = jobs.archive_served_meals(spark, data_dir, root=root)
    assert_same_rows(spark_rows(archived), duckdb_rows(data_dir, ARCHIVED_RESERVATIONS))
    for name in ("reservations", "transfers"):
        stored = read_table(spark, table_path(data_dir, name), name)
        assert_same_rows(spark_rows(spark.read.parquet(f"{root}/{name}").select(*stored.columns)), spark_rows(stored))
    reservations, transfers = (spark.read.parquet(f"{root}/{name}") for name in ("reservations", "transfers"))
    ends = transfers.select("part", F.explode(F.array("srcreservationid", "dstreservationid")).alias("id"))
    assert ends.join(reservations.withColumnRenamed("part", "other"), "id").where("part != other").isEmpty()


def test_a_date_before_all_meals_archives_nothing(spark, odd):
    assert jobs.archive_served_meals(spark, odd, before="1900-01-01").isEmpty()


def test_only_ids_are_stored_on_the_way(spark, odd, monkeypatch):
    columns = set()

    def noted(df, job, plain=archive.staged):
        columns.update(df.columns)
        return plain(df, job)

    monkeypatch.setattr(archive, "staged", noted)
    assert not jobs.archive_served_meals(spark, odd).isEmpty()
    assert columns == {"id", "group_id"}
