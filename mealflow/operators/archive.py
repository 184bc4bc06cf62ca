"""Reservations of past meals and their transfers, moved into an archive.

Reservations that transfers link stay together: as long as one of a group is for a coming
meal, all of it stays live, so no row on one side names a reservation on the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealflow.operators.graph import transfer_groups
from mealflow.session import staged


def past_foods(foods: DataFrame, before: Column) -> DataFrame:
    """Ids of foods all of whose rows were served before ``before``; a NULL time is not."""
    served = F.coalesce(F.col("served_at") < before.cast("timestamp_ntz"), F.lit(False))
    return foods.where(F.col("id").isNotNull()).groupBy("id").agg(F.every(served).alias("past")).where("past").select("id")


def _flagged(rows: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    """``rows`` plus ``flag``: whether ``column`` is one of the distinct ``ids``. NULLs stay out of the join."""
    known = ids.select(F.col("id").alias(column), F.lit(True).alias(flag))
    joined = rows.where(F.col(column).isNotNull()).join(known, column, "left")
    return joined.select(*rows.columns, F.coalesce(flag, F.lit(False)).alias(flag)).unionByName(
        rows.where(F.col(column).isNull()).withColumn(flag, F.lit(False)))


def _split(rows: DataFrame, archived: str, columns: list[str], path: str) -> DataFrame:
    """Write ``rows`` to ``path``, parted into ``part=archive`` and ``part=live``, in one job."""
    parted = rows.select(*columns, F.when(F.col(archived), "archive").otherwise("live").alias("part"))
    parted.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)
    return rows.sparkSession.read.schema(parted.schema).parquet(path)


def archive_served_meals(foods: DataFrame, reservations: DataFrame, transfers: DataFrame, before: Column, root: str) -> DataFrame:
    """Part reservations and transfers under ``root`` and return the archived reservations.

    ``<root>/reservations`` and ``<root>/transfers`` each hold the folders ``part=archive``
    and ``part=live``. The given tables are only read, so a run that stopped is repeated
    with the same ``root`` and replaces what it had written.
    """
    past = staged(past_foods(foods, before), "past_foods")
    # Only ids travel until it is known what stays live; whole rows are dealt out once.
    served = _flagged(reservations.where("id IS NOT NULL").select("id", "foodid"), "foodid", past, "past")
    coming = staged(served.where("NOT past").select("id").distinct(), "coming_reservations")
    groups = staged(transfer_groups(transfers).select(F.col("reservation_id").alias("id"), "group_id"), "transfer_groups")
    live_groups = groups.join(coming, "id", "left_semi").select("group_id").distinct()
    held = staged(groups.join(live_groups, "group_id", "left_semi").select("id").union(coming).distinct(), "held_reservations")
    flagged = _flagged(reservations.where("id IS NOT NULL"), "id", held, "held").withColumn("archived", ~F.col("held")).drop("held")
    flagged = flagged.unionByName(_flagged(reservations.where("id IS NULL"), "foodid", past, "archived"))
    parted = _split(flagged, "archived", reservations.columns, f"{root}/reservations")
    archive = parted.where("part = 'archive'").select(*reservations.columns)
    archived_ids = archive.where(F.col("id").isNotNull()).select("id").distinct()
    ids = staged(groups.select("id").join(archived_ids, "id", "left_semi"), "archived_ids")
    named = _flagged(_flagged(transfers, "srcreservationid", ids, "from_archived"), "dstreservationid", ids, "to_archived")
    _split(named.withColumn("archived", F.expr("from_archived OR to_archived")), "archived", transfers.columns, f"{root}/transfers")
    return archive
