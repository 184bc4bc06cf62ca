"""Bills for the meals that still stand, and the reservations that cannot be billed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealflow.functions.columns import month_of
from mealflow.session import dealt_by, staged

BILLS = "studentid BIGINT, meals BIGINT, amount DECIMAL(22,2), month STRING"


def judged_meals(standing: DataFrame, students: DataFrame, foods: DataFrame) -> DataFrame:
    """Each standing meal once, with its price, serving ``month`` and the ``reason`` it cannot be billed (NULL if it can).

    Exact copies of a reservation are one meal. A food is priced when all rows
    with its id agree on one serving time and price.
    """
    offer = F.struct("served_at", "price")
    prices = staged(
        foods.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("foodid"))
        .agg(F.min(offer).alias("offer"), F.max(offer).alias("other")), "food_prices")
    known = staged(students.where(F.col("studentid").isNotNull()).select("studentid").distinct().withColumn("known", F.lit(True)), "known_ids")
    reason = (
        F.when(F.col("known").isNull(), "unknown_student")
        .when(F.col("offer").isNull(), "unknown_food")
        .when(~F.col("offer").eqNullSafe(F.col("other")), "food_listed_differently")
        .when(F.col("offer.served_at").isNull(), "no_serving_time")
        .when(F.col("offer.price").isNull(), "no_price")
        .when(F.col("offer.price") < 0, "negative_price"))
    meals = dealt_by(standing, *standing.columns).distinct()
    # Hashing the known students spares sorting all meals of a busy one.
    return meals.join(prices, "foodid", "left").join(known.hint("shuffle_hash"), "studentid", "left").select(
        *standing.columns, "offer.price", month_of("offer.served_at").alias("month"), reason.alias("reason"))


def bill_students(standing: DataFrame, students: DataFrame, foods: DataFrame, path: str, month: str | None = None) -> DataFrame:
    """Write each student's bill per serving month to ``<path>/bills`` and return the bills written.

    With ``month`` (``YYYY-MM``) only that month's bills are replaced, even by
    none. Meals that cannot be billed go to ``<path>/review``, with the reason; a
    run for one month sets aside those of the month and those without one.
    """
    meals = judged_meals(standing, students, foods)
    if month is not None:
        meals = meals.where((F.col("month") == month) | F.col("month").isNull())
    meals = staged(meals, "judged_meals")
    # Ranges of months put each bill in one task and each month in few files.
    tasks = int(standing.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    billed = meals.where(F.col("reason").isNull()).select("studentid", "month", "price").repartitionByRange(tasks, "month", "studentid")
    bills = billed.groupBy("studentid", "month").agg(
        F.count(F.lit(1)).alias("meals"), F.sum("price").cast("decimal(22,2)").alias("amount"))
    if month is None:
        bills.write.mode("overwrite").partitionBy("month").parquet(f"{path}/bills")
    else:
        bills.drop("month").write.mode("overwrite").parquet(f"{path}/bills/month={month}")
    meals.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{path}/review/run={month or 'all'}")
    written = standing.sparkSession.read.schema(BILLS).parquet(f"{path}/bills").select("studentid", "month", "meals", "amount")
    return written if month is None else written.where(F.col("month") == month)
