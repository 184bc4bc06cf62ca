"""Transfers held back until the reservations they name are known.

Transfer requests and reservations arrive on streams of their own, and either
may run ahead. Every micro-batch logs the transfers and the reservation ids it
brings under the query's folder, and compares them with what earlier ones
logged. A transfer is released by the micro-batch that brings the last thing it
waited for, so no list of released ones is needed. What waits, and every known
id, lies in storage and takes no memory between micro-batches, however much it is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mealflow import schemas
from mealflow.streaming.common import epoch_path, logged_before, read_epochs


def released_transfers(new: DataFrame, earlier: DataFrame, new_ids: DataFrame, earlier_ids: DataFrame) -> DataFrame:
    """Transfers whose two reservation ids are known now but were not all known, or not yet named, before.

    ``new`` transfers and ``new_ids`` have just arrived. Each transfer comes out
    once, however often its reservations are repeated. One with a NULL id never does.
    """
    transfers = new.withColumn("__new", F.lit(True)).unionByName(earlier.withColumn("__new", F.lit(False)))
    named = transfers.select(F.explode(F.array("srcreservationid", "dstreservationid")).alias("id")).distinct()
    # Hashing the named ids spares sorting all known ones.
    known = (
        new_ids.withColumn("__fresh", F.lit(True)).unionByName(earlier_ids.withColumn("__fresh", F.lit(False)))
        .join(named.hint("shuffle_hash"), "id")
        .groupBy("id").agg(F.every("__fresh").alias("__fresh"))
    )
    source, destination = (
        known.select(F.col("id").alias(f"{end}reservationid"), F.col("__fresh").alias(f"__fresh_{end}")).hint("shuffle_hash")
        for end in ("src", "dst")
    )
    return (
        transfers.join(source, "srcreservationid").join(destination, "dstreservationid")
        .where("__new OR __fresh_src OR __fresh_dst")
        .select(*new.columns)
    )


def start_release_stream(transfers: DataFrame, reservations: list[DataFrame], root: str, available_now: bool = True) -> StreamingQuery:
    """Write released transfers to ``<root>/released``; the same ``root`` resumes after a stop.

    The logs of arrivals are ``<root>/arrived`` and ``<root>/known``. A replayed
    micro-batch replaces its own folders in all three.
    """
    spark, schema = transfers.sparkSession, transfers.schema
    arrivals = reduce(DataFrame.unionByName, [
        transfers.select(F.struct(*transfers.columns).alias("transfer"), F.lit(None).cast("bigint").alias("id")),
        *[r.select(F.lit(None).cast(schema).alias("transfer"), "id") for r in reservations],
    ])

    def logged(rows: DataFrame, name: str, epoch: int) -> tuple[DataFrame, DataFrame]:
        """``rows`` as written to the log ``name``, and what earlier micro-batches wrote there."""
        path = epoch_path(f"{root}/{name}", epoch)
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path), logged_before(spark, f"{root}/{name}", epoch, rows.schema)

    def write(batch: DataFrame, epoch: int) -> None:
        complete = F.col("transfer.srcreservationid").isNotNull() & F.col("transfer.dstreservationid").isNotNull()
        new, earlier = logged(batch.where(complete).select("transfer.*"), "arrived", epoch)
        new_ids, earlier_ids = logged(batch.where(F.col("id").isNotNull()).select("id"), "known", epoch)
        released_transfers(new, earlier, new_ids, earlier_ids).write.mode("overwrite").parquet(epoch_path(f"{root}/released", epoch))

    writer = arrivals.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_released(spark, root: str) -> DataFrame:
    return read_epochs(spark, f"{root}/released", schemas.TRANSFER_REQUESTS)
