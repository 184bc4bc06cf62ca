"""Reservations beyond a food's stock, moved to other foods of the same day.

Every step is spread over tasks even if one food or one day holds a large share of the
rows: :func:`running_total` numbers the rows of a key in ranges of about equal size, exact
repeats travel as one row with a count, and a reservation meets its new portion by an
equality join on the day and the place in that day's queue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealflow.functions.columns import calendar_day
from mealflow.session import staged

RESERVATION = ["id", "studentid", "foodid", "reserved_at"]
#: Who comes first: the earlier reservation; unknown times and students come last.
QUEUE = ["reserved_at", "id", "studentid", "foodid"]
#: Portions listed in one array while a run of them is unfolded.
RUN = 10_000


def running_total(rows: DataFrame, key: str, order: list[str], amount: str, name: str) -> DataFrame:
    """``rows`` plus ``name``: the sum of ``amount`` over the rows of the same ``key`` that come earlier.

    Rows are ordered by the columns of ``order``, nulls last, which must tell all rows of a key apart.
    """
    order = [F.asc_nulls_last(c) for c in order]
    dealt = staged(rows.repartitionByRange(F.col(key), *order).withColumn("__range", F.spark_partition_id()), "ranges")
    earlier_ranges = Window.partitionBy(key).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    carried = dealt.groupBy(key, "__range").agg(F.sum(amount).alias("__sum")).select(
        key, "__range", F.coalesce(F.sum("__sum").over(earlier_ranges), F.lit(0)).alias("__carried"))
    earlier_rows = Window.partitionBy(key, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    total = F.col("__carried") + F.coalesce(F.sum(amount).over(earlier_rows), F.lit(0))
    return dealt.join(carried, [key, "__range"]).select(*rows.columns, total.alias(name))


def unfolded(rows: DataFrame, start: str, count: str) -> DataFrame:
    """Each row ``count`` times, with the numbers from ``start`` on as ``place``."""
    runs = rows.where(F.col(count) > 0).withColumn("__run", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1, F.lit(RUN).cast("bigint"))))
    last = F.least(F.col("__run") + RUN, F.col(count)) - 1
    return runs.withColumn("place", F.explode(F.sequence(F.col(start) + F.col("__run"), F.col(start) + last))).drop("__run", start, count)


def offerings(foods: DataFrame, standing: DataFrame, day=None) -> DataFrame:
    """``foodid, day, stock, reserved`` per food with a known time and stock, served from ``day`` on.

    Exact copies of a food are one. Foods that share an id but differ are left out.
    """
    row = F.struct(*sorted(c for c in foods.columns if c != "id"))
    listed = foods.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("foodid")).agg(F.min(row).alias("food"), F.max(row).alias("other"))
    listed = listed.where(F.col("food").eqNullSafe(F.col("other")) & F.col("food.served_at").isNotNull() & F.col("food.inventory").isNotNull())
    if day is not None:
        listed = listed.where(F.col("food.served_at") >= F.lit(day).cast("date").cast("timestamp_ntz"))
    counts = standing.where(F.col("foodid").isNotNull()).groupBy("foodid").agg(F.count(F.lit(1)).alias("reserved"))
    return listed.join(counts, "foodid", "left").select(
        "foodid", calendar_day("food.served_at").alias("day"),
        F.greatest(F.col("food.inventory").cast("bigint"), F.lit(0)).alias("stock"), F.coalesce("reserved", F.lit(0)).alias("reserved"))


def plan_rebooking(foods: DataFrame, standing: DataFrame, day=None) -> DataFrame:
    """One row per standing reservation beyond its food's stock, with the food that takes it.

    The earliest reservations of a food keep their portions. The others queue up per serving
    day, in the same order, for the portions that the day's foods have left. ``rebooked``
    tells whether one was found, ``new_foodid`` names its food, and ``number`` counts the
    rebooked rows from 0 without gaps. Reservations without an id are not considered.
    """
    standing = staged(standing.where(F.col("id").isNotNull()).select(*RESERVATION), "standing")
    offers = staged(offerings(foods, standing, day), "offerings")
    crowded = offers.where("reserved > stock").select("foodid", "day", "stock")
    copies = standing.join(crowded, "foodid").groupBy(*RESERVATION, "day", "stock").agg(F.count(F.lit(1)).alias("copies"))
    placed = running_total(copies, "foodid", QUEUE, "copies", "earlier")
    surplus = placed.withColumn("surplus", F.least("copies", F.expr("earlier + copies - stock"))).where("surplus > 0")
    queue = staged(running_total(surplus.select(*RESERVATION, "day", "surplus"), "day", QUEUE, "surplus", "start"), "queue")

    left = offers.where("stock > reserved").select("foodid", "day", F.expr("stock - reserved").alias("free"))
    left = staged(running_total(left, "day", ["foodid"], "free", "start"), "portions_left")
    wanted = queue.groupBy("day").agg(F.sum("surplus").alias("wanted"))
    found = wanted.join(left.groupBy("day").agg(F.sum("free").alias("free")), "day").withColumn("moved", F.least("wanted", "free"))
    # One row per calendar day, so the unpartitioned window stays small.
    earlier_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = found.select("day", "wanted", F.coalesce(F.sum("moved").over(earlier_days), F.lit(0)).alias("before"))
    taken = left.join(days, "day").withColumn("free", F.least("free", F.expr("wanted - start")))
    portions = unfolded(taken, "start", "free").select("day", "place", F.col("foodid").alias("new_foodid"), F.expr("before + place").alias("number"))
    return unfolded(queue, "start", "surplus").join(portions, ["day", "place"], "left").select(
        *RESERVATION, F.col("new_foodid").isNotNull().alias("rebooked"), "new_foodid", "number")


def with_new_reservations(plan: DataFrame, reservations: DataFrame, transfers: DataFrame) -> DataFrame:
    """``plan`` plus ``new_id``, used by no reservation or transfer so far, and ``moved_at``.

    A move must count as the latest one of its reservation: its time is never before a
    logged transfer, and unknown where an earlier transfer's time is unknown.
    """
    ends = transfers.agg(F.max(F.greatest("srcreservationid", "dstreservationid")).alias("id"), F.max("changed_at").alias("at")).first()
    highest = max(reservations.agg(F.max("id")).first()[0] or 0, ends["id"] or 0)
    undated = transfers.where(F.col("changed_at").isNull() & F.col("dstreservationid").isNotNull()).select(
        F.col("dstreservationid").alias("id"), F.lit(True).alias("undated")).distinct()
    now = F.greatest(F.localtimestamp(), F.lit(str(ends["at"]) if ends["at"] else None).cast("timestamp_ntz"))
    return plan.join(staged(undated, "undated"), "id", "left").select(
        *plan.columns, (F.col("number") + F.lit(highest + 1)).alias("new_id"), F.when(F.col("undated").isNull(), now).alias("moved_at"))
