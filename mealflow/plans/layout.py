"""Writing tables: plain copies, copies laid out for point lookups, and
per-day publishing.

Written tables are Parquet folders. Every function returns the rows as read
back from storage, so callers see what was written rather than a lazy plan
that would be recomputed against changed inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mealflow.operators.audits import distinct_reservations

# Rows per Parquet row group in a clustered copy; small groups let a lookup of
# one key skip all but a few groups inside each file.
CLUSTER_ROW_GROUP_BYTES = 1 << 20


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` (replacing it) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def clean_reservations(reservations: DataFrame, path: str) -> DataFrame:
    """Write reservations with exact repeated rows collapsed to one."""
    return write_table(distinct_reservations(reservations), path)


def write_clustered(
    df: DataFrame,
    path: str,
    key: str = "studentid",
    files: int | None = None,
    row_group_bytes: int = CLUSTER_ROW_GROUP_BYTES,
) -> DataFrame:
    """Write ``df`` range-partitioned and sorted by ``key``, for point lookups.

    Each file then covers a narrow key range, and inside a file each row group
    does too, so a filter on ``key`` skips files and row groups by their
    min/max statistics; a Parquet bloom filter on ``key`` also skips groups
    whose range contains the key but not its value. Rows are spread by a hash
    of the whole row after the key, so a key held by a large share of the
    table still splits across several files instead of one.
    """
    spark = df.sparkSession
    if files is None:
        files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    laid_out = (
        df.repartitionByRange(files, F.col(key).asc_nulls_last(), spread)
        .sortWithinPartitions(F.col(key).asc_nulls_last(), spread)
    )
    (
        laid_out.write.mode("overwrite")
        .option("parquet.block.size", str(row_group_bytes))
        .option(f"parquet.bloom.filter.enabled#{key}", "true")
        .parquet(path)
    )
    return spark.read.parquet(path)


def publish_by_day(df: DataFrame, path: str, day: str = "day", writers: int = 64) -> None:
    """Write ``df`` to one folder per value of ``day``, one file per day.

    Only the days present in ``df`` are replaced, so rerunning one day leaves
    every other day's folder as it was. Rows are gathered by day into
    ``writers`` tasks: each day is written by one task (one file per day),
    and the folders, whose cost is mostly file-system work, are spread over
    many tasks. An explicit task count keeps adaptive execution from merging
    a small result into a single writer.
    """
    (
        df.repartition(writers, day)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day)
        .parquet(path)
    )


def read_published(spark, path: str, day: str = "day", schema: StructType | None = None) -> DataFrame:
    """Read a table written by :func:`publish_by_day`, with ``day`` as a date.

    A table without any day has no file to tell its columns; ``schema`` does.
    """
    df = spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)
    return df.withColumn(day, F.col(day).cast("date"))
