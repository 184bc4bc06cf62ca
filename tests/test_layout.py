"""Written layouts: clustered lookups skip data, per-day publishing replaces one day."""

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from mealflow.operators import reports
from mealflow.plans import layout
from mealflow.sources.tables import read_table, table_path
from tests.compare import assert_same_rows, spark_rows


def _groups_that_may_hold(path, column, value):
    """(rows in row groups whose min/max range holds value, all rows)."""
    maybe = total = 0
    for file in glob.glob(os.path.join(path, "*.parquet")):
        meta = pq.ParquetFile(file).metadata
        index = meta.schema.to_arrow_schema().get_field_index(column)
        for g in range(meta.num_row_groups):
            group = meta.row_group(g)
            total += group.num_rows
            stats = group.column(index).statistics
            if stats is None or not stats.has_min_max or stats.min <= value <= stats.max:
                maybe += group.num_rows
    return maybe, total


def test_clustered_lookup_reads_a_small_part(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    students = read_table(spark, table_path(data_dir, "students"), "students")
    target = tempfile.mkdtemp(prefix="clustered-") + "/students"
    copy = layout.write_clustered(students, target, "studentid", files=16)
    assert_same_rows(spark_rows(copy), spark_rows(students))
    lookup_copy = reports.student_lookup(spark.read.parquet(target), 1001)
    assert_same_rows(spark_rows(lookup_copy), spark_rows(reports.student_lookup(students, 1001)))
    maybe, total = _groups_that_may_hold(target, "studentid", 1001)
    assert total == students.count()
    assert maybe <= total / 8


def test_republishing_a_day_replaces_only_that_day(spark):
    rows = [("2024-01-01", 1), ("2024-01-02", 2), ("2024-01-03", 3)]
    df = spark.createDataFrame(rows, "d string, n int").select(F.to_date("d").alias("day"), "n")
    target = tempfile.mkdtemp(prefix="published-") + "/summary"
    layout.publish_by_day(df, target)
    layout.publish_by_day(df.where(F.col("day") == F.lit("2024-01-02").cast("date")).withColumn("n", F.lit(20)), target)
    got = {(r["day"].isoformat(), r["n"]) for r in layout.read_published(spark, target).collect()}
    assert got == {("2024-01-01", 1), ("2024-01-02", 20), ("2024-01-03", 3)}
