"""Live reports kept current as reservation requests arrive on a stream.

The stream is reduced to per-food counts (``pairs`` and ``reserved``) by a
stateful aggregation whose state holds one row per food, however many
requests arrive. Each micro-batch then joins those counts with the fixed
foods table in ordinary batch Spark (adaptive joins, no per-request join) and
writes the whole current result to ``<root>/snapshots/epoch=<id>``; the latest
epoch is the live result. A replayed micro-batch rewrites its own epoch from
the checkpointed state, so nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mealflow.operators import reports
from mealflow.streaming.common import epoch_path, frozen, read_latest_epoch


def _per_food(requests: DataFrame) -> DataFrame:
    return reports.reservations_per_food(requests)


def start_live_report(
    requests: DataFrame, derive: Callable[[DataFrame], DataFrame], root: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``derive(per_food_counts)`` current under ``<root>/snapshots``."""

    def write(per_food: DataFrame, epoch: int) -> None:
        derive(per_food).write.mode("overwrite").parquet(epoch_path(f"{root}/snapshots", epoch))

    writer = (
        _per_food(requests)
        .writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def live_reservation_counts(foods: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Reservation counts per (serving day, food name)."""
    return lambda per_food: reports.counts_by_day_from_food_counts(foods, per_food)


def live_daily_revenue(foods: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Revenue per serving day."""
    return lambda per_food: reports.revenue_by_day_from_food_counts(foods, per_food).select("day", "daily_revenue")


def live_remaining_inventory(foods: DataFrame, reservations: DataFrame, snapshot_path: str) -> Callable:
    """Remaining inventory per foods row, over stored reservations plus the stream.

    Stored reservations are counted per food once, when the stream first
    starts, and kept under ``snapshot_path``.
    """
    stored = frozen(reports.reservations_per_food(reservations), snapshot_path)

    def derive(per_food: DataFrame) -> DataFrame:
        combined = (
            stored.unionByName(per_food)
            .groupBy("foodid")
            .agg(F.sum("pairs").alias("pairs"), F.sum("reserved").alias("reserved"))
        )
        return reports.remaining_from_food_counts(foods, combined).select("id", "food_name", "remaining_count")

    return derive


RESERVATION_COUNTS_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("food_name", T.StringType()),
     T.StructField("reservation_count", T.LongType())]
)
DAILY_REVENUE_SCHEMA = T.StructType(
    [T.StructField("day", T.DateType()), T.StructField("daily_revenue", T.DecimalType(22, 2))]
)
REMAINING_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("food_name", T.StringType()),
     T.StructField("remaining_count", T.LongType())]
)


def read_live(spark, root: str, schema: T.StructType) -> DataFrame:
    """The current result of a live report with this ``root``."""
    return read_latest_epoch(spark, f"{root}/snapshots", schema)
