"""Rebooking as a resumable run over stored tables.

What moves where is decided once and written to ``<root>/rebookings/run=<run>``. The new
reservations and their transfers are then appended from it, each to a folder named by the
run. A run that stopped anywhere is called again with the same name: it keeps its decisions
and replaces only its own folders, so no reservation moves twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealflow.operators import rebooking, repair
from mealflow.plans import ingest


def rebook_oversold_meals(foods: DataFrame, root: str, run: str, day=None) -> DataFrame:
    """Rebook under ``<root>/reservations`` and ``<root>/transfers``; returns the surplus reservations.

    Both tables must have been started by :func:`mealflow.plans.ingest.open_table`. A new
    reservation keeps the student and time of the old one. Rows that share an id share a
    transfer's effect; :func:`mealflow.operators.repair.repair_tables` makes ids unique.
    """
    if not run or "/" in run or run == ingest.INITIAL_BATCH:
        raise ValueError("run must be a plain, non-empty name other than 'initial'")
    spark, decided = foods.sparkSession, f"{root}/rebookings/run={run}"
    if not ingest.exists(spark, f"{decided}/_SUCCESS"):
        reservations, transfers = (ingest.read_stored(spark, f"{root}/{t}", t) for t in ("reservations", "transfers"))
        plan = rebooking.plan_rebooking(foods, repair.standing_reservations(reservations, transfers), day)
        rebooking.with_new_reservations(plan, reservations, transfers).write.mode("overwrite").parquet(decided)
    moves = spark.read.parquet(decided)
    moved = moves.where("rebooked")
    moved.select(F.col("new_id").alias("id"), "studentid", F.col("new_foodid").alias("foodid"), "reserved_at").write.mode(
        "overwrite").parquet(f"{root}/reservations/batch={run}")
    moved.select(F.col("id").alias("srcreservationid"), F.col("new_id").alias("dstreservationid"), F.col("moved_at").alias("changed_at")).write.mode(
        "overwrite").parquet(f"{root}/transfers/batch={run}")
    return moves.select(*rebooking.RESERVATION, "rebooked", "new_foodid")
