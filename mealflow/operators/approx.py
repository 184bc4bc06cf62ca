"""Estimates with stated error bounds, built from mergeable summaries.

Each estimate is computed as small per-partition or per-key summaries that
merge exactly, so no step gathers the raw rows of a group in one place:

* distinct students per day: HyperLogLog sketches per food, merged per day;
* lead-time quantiles: Spark's mergeable percentile summaries per dish;
* heavy-hitter students: Misra-Gries summaries per partition, merged by sum.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mealflow.functions.columns import calendar_day, hours_between

# log2 of the HyperLogLog register count: about 0.6% relative standard error,
# well inside a 5% bound, and exact for small counts (list mode).
HLL_LG_K = 14


def approx_students_per_day(foods: DataFrame, reservations: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct students with reservations, per serving day.

    Reservations are summarised per food as a HyperLogLog sketch before the
    join, so the join and the per-day merge handle one sketch per food
    instead of one row per reservation.
    """
    sketches = (
        reservations.where(F.col("foodid").isNotNull())
        .groupBy("foodid")
        .agg(F.hll_sketch_agg("studentid", lg_k).alias("sketch"))
    )
    days = foods.where(F.col("served_at").isNotNull()).select(
        F.col("id").alias("foodid"), calendar_day("served_at").alias("day")
    )
    return (
        days.join(sketches, "foodid")
        .groupBy("day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_students"))
    )


def approx_lead_time_quantiles(foods: DataFrame, reservations: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimated median and 90th percentile of reservation lead time, per dish.

    Lead time is the hours from reservation to serving (negative when reserved
    after serving). Each estimate is one of the dish's lead times, with rank
    error at most ``pairs / accuracy``.
    """
    served = foods.where(F.col("served_at").isNotNull() & F.col("name").isNotNull()).select(
        F.col("id").alias("foodid"), "name", "served_at"
    )
    pairs = reservations.where(F.col("reserved_at").isNotNull()).select("foodid", "reserved_at").join(served, "foodid")
    quantiles = F.percentile_approx(hours_between("reserved_at", "served_at"), [0.5, 0.9], accuracy)
    return (
        pairs.groupBy(F.col("name").alias("food_name"))
        .agg(F.count(F.lit(1)).alias("pairs"), quantiles.alias("q"))
        .select(
            "food_name",
            "pairs",
            F.col("q")[0].alias("median_lead_hours"),
            F.col("q")[1].alias("p90_lead_hours"),
        )
    )


def _prune(counts: pd.Series, k: int) -> pd.Series:
    # Misra-Gries step: subtract the (k+1)-th largest count, keep positives.
    if len(counts) <= k:
        return counts
    top = counts.nlargest(k + 1)
    kept = top.iloc[:k] - top.iloc[k]
    return kept[kept > 0]


def _summarise(k: int, key: str):
    def summarise(batches):
        counts = pd.Series(dtype="int64")
        for batch in batches:
            ids = batch[key].dropna()
            if len(ids):
                counts = counts.add(ids.value_counts(), fill_value=0)
            if len(counts) > 8 * k:
                counts = _prune(counts, k)
        counts = _prune(counts, k)
        yield pd.DataFrame({key: counts.index.astype("int64"), "count": counts.to_numpy().astype("int64")})

    return summarise


def approx_top_students(reservations: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """Students holding at least ``share`` of all reservations, with estimated counts.

    Each partition keeps a Misra-Gries summary of ``k = ceil(1/error)``
    counters; summed, they undercount any student by at most ``error * N``
    (N: rows with a student). Every student at or above ``share * N`` is
    reported, and none below ``(share - error) * N``.
    """
    k = int(-(-1 // error))
    summary_schema = T.StructType([T.StructField("studentid", T.LongType()), T.StructField("count", T.LongType())])
    summaries = reservations.select("studentid").where(
        F.col("studentid").isNotNull()  # a NULL would turn the ids of its batch into floats
    ).mapInPandas(_summarise(k, "studentid"), summary_schema)
    total = reservations.where(F.col("studentid").isNotNull()).agg(F.count(F.lit(1)))
    threshold = F.lit(share - 1.0 / (k + 1)) * total.scalar()
    return (
        summaries.groupBy("studentid")
        .agg(F.sum("count").cast("bigint").alias("estimated_count"))
        .where(F.col("estimated_count") >= threshold)
    )
