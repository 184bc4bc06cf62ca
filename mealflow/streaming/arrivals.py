"""Arrival-order jobs on a stream of reservation requests.

* Deduplication keeps the first arrival of each reservation id. Seen ids are
  kept in the state of a streaming aggregation without expiry; within a
  micro-batch the smallest ``seq`` wins, so the result does not depend on how
  the stream is cut.
* Late detection carries one value between micro-batches, the latest request
  time seen so far, in ``<root>/marks/epoch=<id>``; each micro-batch runs the
  batch algorithm of :func:`mealflow.operators.arrivals.late_requests` from
  that mark.

Both write per-epoch folders replaced on replay, so output is exactly once.
The stream must arrive in ascending ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mealflow import schemas
from mealflow.functions.columns import wall_clock
from mealflow.operators.arrivals import REQUEST_COLUMNS, late_requests
from mealflow.streaming.common import epoch_path, exists, read_epochs

LATE_SCHEMA = T.StructType(
    list(schemas.RESERVATION_REQUESTS.fields)
    + [T.StructField("high_mark", T.TimestampNTZType()), T.StructField("lateness_seconds", T.LongType())]
)


def dedup_stream(requests: DataFrame) -> DataFrame:
    """Per reservation id, as a stream of updates: its first row, its first
    and latest ``seq``. Rows with a NULL id each form their own group.

    A streaming aggregation (JVM side, state per id without expiry); the
    sink keeps a group's first row only in the micro-batch where the id first
    appears, which on an ascending stream is when its first ``seq`` lies
    beyond every earlier micro-batch.
    """
    columns = requests.columns
    key = F.struct(F.col("id"), F.when(F.col("id").isNull(), F.col("seq")).alias("unkeyed"))
    return requests.groupBy(key.alias("__key")).agg(
        F.min_by(F.struct(*columns), F.col("seq")).alias("first"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def _start(df: DataFrame, write, root: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _mark_before(spark, folder: str, epoch: int, column: str):
    if not exists(spark, folder):
        return None
    return spark.read.parquet(folder).where(F.col("epoch") < epoch).agg(F.max(column)).first()[0]


def start_dedup_stream(requests: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Write the first arrival of each id to ``<root>/kept``."""
    spark = requests.sparkSession

    def write(updates: DataFrame, epoch: int) -> None:
        before = _mark_before(spark, f"{root}/seen", epoch, "last_seq")
        updates = updates.persist()
        new = updates if before is None else updates.where(F.col("first_seq") > F.lit(before))
        new.select("first.*").write.mode("overwrite").parquet(epoch_path(f"{root}/kept", epoch))
        updates.agg(F.max("last_seq").alias("last_seq")).write.mode("overwrite").parquet(
            epoch_path(f"{root}/seen", epoch)
        )
        updates.unpersist()

    writer = (
        dedup_stream(requests)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_kept(spark, root: str) -> DataFrame:
    return read_epochs(spark, f"{root}/kept", schemas.RESERVATION_REQUESTS)


def start_late_stream(requests: DataFrame, root: str, allowed_seconds: int = 3600, available_now: bool = True) -> StreamingQuery:
    """Write late requests to ``<root>/late``, carrying the high mark across micro-batches."""
    spark = requests.sparkSession

    def write(batch: DataFrame, epoch: int) -> None:
        before = _mark_before(spark, f"{root}/marks", epoch, "high_mark")
        batch = batch.select(*REQUEST_COLUMNS).persist()
        late_requests(batch, allowed_seconds, before).write.mode("overwrite").parquet(
            epoch_path(f"{root}/late", epoch)
        )
        mark = batch.agg(F.max("reserved_at").alias("m")).select(
            F.greatest(F.col("m"), wall_clock(before)).alias("high_mark")
        )
        mark.write.mode("overwrite").parquet(epoch_path(f"{root}/marks", epoch))
        batch.unpersist()

    return _start(requests, write, root, available_now)


def read_late(spark, root: str) -> DataFrame:
    return read_epochs(spark, f"{root}/late", LATE_SCHEMA)
