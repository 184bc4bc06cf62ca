"""Guarded appends: add an incoming batch to a stored table under its rules.

A stored table written by this module is a Parquet folder holding one
sub-folder per write, ``batch=<batch id>``. Appending a batch:

1. judges the batch against the table as it was before the batch (its own
   folder excluded, so a rerun never judges rows against themselves);
2. writes the verdicts once to a staging folder and works from that copy,
   because verdicts computed lazily would change once the table grows;
3. in ``raise`` mode, fails naming the first rejected ``seq`` if any row is
   rejected; nothing is written to the table or the quarantine and the verdicts
   are removed, so a corrected batch may come under the same id;
4. writes the accepted rows (stored columns only) to ``batch=<id>`` of the
   table and the rejected rows to ``batch=<id>`` of the quarantine table,
   each replacing only its own folder.

A rerun after a stop at any point therefore leaves each accepted row stored
exactly once. An id belongs to the batch appended under it: another batch with
that id is refused. Appends to one table need a single writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealflow import schemas
from mealflow.operators.guards import admit
from mealflow.sources.tables import conform

INITIAL_BATCH = "initial"


class RejectedBatch(Exception):
    """A batch refused in ``raise`` mode because some row breaks a rule."""


class BatchIdTaken(ValueError):
    """Another batch was already appended under the same id."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _fingerprint(rows: DataFrame, columns: list[str]) -> tuple:
    # Equal for equal rows in any order; NULLs count with their column's place.
    cells = F.struct(*[F.coalesce(F.col(c).cast("string"), F.lit("\x00")).alias(c) for c in columns])
    return tuple(rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(cells).cast("decimal(38,0)"))).first())


def batch_folders(spark: SparkSession, table_path: str) -> list[str]:
    """The ``batch=`` sub-folders of a table (a metadata listing)."""
    fs, p = _fs(spark, table_path)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().toString()
        for s in fs.listStatus(p)
        if s.isDirectory() and s.getPath().getName().startswith("batch=")
    )


def read_stored(spark: SparkSession, table_path: str, table: str, excluding: str | None = None) -> DataFrame:
    """Read a table written by this module, leaving out batch ``excluding``."""
    folders = [f for f in batch_folders(spark, table_path) if not f.endswith(f"/batch={excluding}")]
    if not folders:
        return spark.createDataFrame([], schemas.STORED[table])
    return conform(spark.read.parquet(*folders), schemas.STORED[table], table)


def read_appended(spark: SparkSession, table_path: str, table: str, batch_id: str) -> DataFrame:
    """The rows that batch ``batch_id`` added to a table written by this module."""
    return conform(spark.read.parquet(f"{table_path}/batch={batch_id}"), schemas.STORED[table], table)


def create_table(df: DataFrame, table_path: str, table: str) -> DataFrame:
    """Start a table at ``table_path`` from the rows of ``df`` (its first batch)."""
    rows = conform(df, schemas.STORED[table], table)
    rows.write.mode("overwrite").parquet(f"{table_path}/batch={INITIAL_BATCH}")
    return read_stored(df.sparkSession, table_path, table)


def open_table(df: DataFrame, table_path: str, table: str) -> DataFrame:
    """The table at ``table_path``, started from the rows of ``df`` if it does not exist yet."""
    if exists(df.sparkSession, f"{table_path}/batch={INITIAL_BATCH}/_SUCCESS"):
        return read_stored(df.sparkSession, table_path, table)
    return create_table(df, table_path, table)


def guarded_append(
    batch: DataFrame,
    table: str,
    table_path: str,
    quarantine_path: str,
    staging_path: str,
    batch_id: str,
    mode: str = "quarantine",
) -> DataFrame:
    """Append ``batch`` to stored table ``table`` under its rules; return every verdict.

    ``batch`` must already conform to the declared batch schema (see
    :func:`mealflow.sources.read_batch`). ``mode`` is ``'quarantine'`` or
    ``'raise'``.
    """
    if mode not in ("quarantine", "raise"):
        raise ValueError("mode must be 'quarantine' or 'raise'")
    if not batch_id or "/" in batch_id or batch_id == INITIAL_BATCH:
        raise ValueError("batch_id must be a plain, non-empty name other than 'initial'")
    spark = batch.sparkSession
    verdict_path = f"{staging_path}/batch={batch_id}"
    judged = exists(spark, f"{verdict_path}/_SUCCESS")
    if judged and _fingerprint(batch, batch.columns) != _fingerprint(spark.read.parquet(verdict_path), batch.columns):
        if exists(spark, f"{table_path}/batch={batch_id}"):
            raise BatchIdTaken(f"another batch was appended under id {batch_id}")
        judged = False  # verdicts of a batch that never reached the table
    if not judged:
        stored = read_stored(spark, table_path, table, excluding=batch_id)
        admit(table, stored, batch).write.mode("overwrite").parquet(verdict_path)
    verdicts = spark.read.parquet(verdict_path)

    if mode == "raise":
        first = verdicts.where(F.col("violation").isNotNull()).agg(F.min("seq")).first()[0]
        if first is not None:
            if not judged:
                fs, folder = _fs(spark, verdict_path)
                fs.delete(folder, True)
            raise RejectedBatch(f"batch {batch_id} refused: row with seq {first} breaks a rule")

    stored_columns = [f.name for f in schemas.STORED[table].fields]
    verdicts.where(F.col("violation").isNull()).select(*stored_columns).write.mode("overwrite").parquet(
        f"{table_path}/batch={batch_id}"
    )
    verdicts.where(F.col("violation").isNotNull()).write.mode("overwrite").parquet(
        f"{quarantine_path}/batch={batch_id}"
    )
    return verdicts
