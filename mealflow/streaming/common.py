"""Helpers shared by the streaming jobs: frozen snapshots and epoch folders.

Streaming sinks here write each micro-batch to its own folder named by the
batch id (``epoch=<id>``), replacing it on a retry. Together with the query's
checkpoint this makes each row's output appear exactly once, even when a
micro-batch is replayed after a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def frozen(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and read it from there on every later call.

    Streams judge against a snapshot of stored rows taken when they first
    start; a restart must see the same snapshot even after rows were appended.
    """
    spark = df.sparkSession
    if not exists(spark, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def epoch_path(root: str, epoch: int) -> str:
    return f"{root}/epoch={epoch}"


def read_epochs(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows written under ``root`` by per-epoch sinks (empty when none)."""
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(root).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def read_latest_epoch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of the latest epoch under ``root``: the current state of a live result."""
    if not exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.parquet(root)
    latest = df.agg(F.max("epoch")).scalar()
    return df.where(F.col("epoch") == latest).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


#: Epochs of a log after which their rows are gathered into one folder.
GATHER_EVERY = 100


def _logged(spark: SparkSession, root: str, start: int, stop: int, schema: T.StructType) -> DataFrame:
    folders = [f"{root}/before={start}"] * (start > 0) + [epoch_path(root, e) for e in range(start, stop)]
    folders = [f for f in folders if exists(spark, f)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def logged_before(spark: SparkSession, root: str, epoch: int, schema: T.StructType) -> DataFrame:
    """The rows that micro-batches before ``epoch`` wrote to their epoch folders under ``root``.

    Epochs that already hold later rows (of a run that stopped) are not read.
    Every ``GATHER_EVERY`` epochs the rows so far are gathered into one
    folder, so that a long-running stream opens a bounded number of them.
    """
    start = epoch - epoch % GATHER_EVERY
    if start and not exists(spark, f"{root}/before={start}/_SUCCESS"):
        _logged(spark, root, start - GATHER_EVERY, start, schema).write.mode("overwrite").parquet(f"{root}/before={start}")
    return _logged(spark, root, start, epoch, schema)


def run_available(query) -> None:
    """Wait for a query started with ``availableNow`` and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
