"""Reservation demand forecast per dish, for setting inventory.

History is the number of reservations per dish and serving day, counting days
on which a dish was offered but not reserved as zero. A dish is identified by
its normal name (see :func:`mealflow.functions.normal_dish_name`), so
spellings that differ only by case, spaces or Unicode form share a history.

The forecast for a dish on a coming day is, over the last ``window_days`` (by default all) of
history, the overall mean per offering plus a dish effect plus a weekday
effect. Each effect is the group's mean minus the overall mean, shrunk by
empirical Bayes: weight ``n * tau2 / (n * tau2 + sigma2)`` for a group with
``n`` offering days, where ``sigma2`` is the pooled variance within groups and
``tau2`` the variance of the true group means (the variance of the group means
less the part that noise explains). Groups that do not really differ thus
fall back to the overall mean, and well-observed groups that do keep their own
level. ``suggested_inventory`` adds ``z`` standard deviations of the day-to-day
spread (1.645: enough on about 95% of days under a normal spread).

Every step is a grouped aggregation or a scalar aggregate; no dish's history
is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealflow.functions.columns import calendar_day, normal_dish_name
from mealflow.operators.reports import reservations_per_food
from mealflow.session import staged


def demand_history(foods: DataFrame, reservations: DataFrame) -> DataFrame:
    """Reservations per (dish, serving day): ``dish, day, reservations``."""
    per_food = reservations_per_food(reservations).select("foodid", "reserved")
    offered = foods.where(F.col("served_at").isNotNull() & F.col("name").isNotNull()).select(
        "id", "name", calendar_day("served_at").alias("day")
    )
    names = offered.select("name").distinct().withColumn("dish", normal_dish_name("name"))
    return (
        offered.join(per_food, offered["id"] == per_food["foodid"], "left")
        .join(names, "name")
        .groupBy("dish", "day")
        .agg(F.sum(F.coalesce(F.col("reserved"), F.lit(0))).cast("bigint").alias("reservations"))
    )


def _shrunk_effect(recent: DataFrame, key, name: str, mean, sigma2) -> DataFrame:
    groups = recent.groupBy(key.alias(name)).agg(
        F.avg("reservations").alias("m"), F.count(F.lit(1)).alias("n")
    )
    between = groups.agg((F.var_samp("m") - sigma2 * F.avg(F.lit(1.0) / F.col("n"))).alias("t"))
    tau2 = F.greatest(F.coalesce(between.scalar(), F.lit(0.0)), F.lit(0.0))
    weight = F.when(sigma2 <= 0, F.lit(1.0)).otherwise(F.col("n") * tau2 / (F.col("n") * tau2 + sigma2))
    return groups.select(name, (weight * (F.col("m") - mean)).alias(f"{name}_effect"), F.col("n").alias(f"{name}_days"))


def forecast_from_history(
    history: DataFrame,
    start,
    horizon: int = 7,
    window_days: int | None = None,
    z: float = 1.645,
) -> DataFrame:
    """Forecast per dish for the ``horizon`` days from ``start`` (a date),
    learnt from all ``history`` before ``start``, or its last ``window_days``."""
    start_day = F.lit(start).cast("date")
    recent = history.where(F.col("day") < start_day)
    if window_days is not None:
        recent = recent.where(F.col("day") >= F.date_sub(start_day, window_days))
    mean = recent.agg(F.avg("reservations")).scalar()
    per_dish = recent.groupBy("dish").agg(F.var_samp("reservations").alias("v"), F.count(F.lit(1)).alias("n"))
    sigma2 = F.coalesce(
        per_dish.where(F.col("n") > 1)
        .agg(F.sum(F.col("v") * (F.col("n") - 1)) / F.sum(F.col("n") - 1))
        .scalar(),
        F.lit(0.0),
    )
    dish_effect = _shrunk_effect(recent, F.col("dish"), "dish", mean, sigma2)
    weekday_effect = _shrunk_effect(recent, F.dayofweek("day"), "weekday", mean, sigma2)
    days = F.sequence(start_day, F.date_add(start_day, horizon - 1))
    upcoming = (
        history.select("dish")
        .distinct()
        .join(dish_effect, "dish", "left")
        .withColumn("day", F.explode(days))
        .withColumn("weekday", F.dayofweek("day"))
        .join(weekday_effect, "weekday", "left")
    )
    forecast = F.greatest(
        mean + F.coalesce(F.col("dish_effect"), F.lit(0.0)) + F.coalesce(F.col("weekday_effect"), F.lit(0.0)),
        F.lit(0.0),
    )
    return upcoming.select(
        F.col("dish").alias("food_name"),
        "day",
        forecast.cast("double").alias("forecast_reservations"),
        F.ceil(forecast + F.lit(z) * F.sqrt(sigma2)).cast("bigint").alias("suggested_inventory"),
        F.coalesce(F.col("dish_days"), F.lit(0)).cast("bigint").alias("history_days"),
    )


def inventory_demand_forecast(foods: DataFrame, reservations: DataFrame, horizon: int = 7) -> DataFrame:
    """Forecast for the ``horizon`` days after the last serving day on record."""
    history = demand_history(foods, reservations)
    start = F.date_add(history.agg(F.max("day")).scalar(), 1)
    return forecast_from_history(history, start, horizon)


def backtest_demand_forecast(foods: DataFrame, reservations: DataFrame, days: int = 28) -> DataFrame:
    """Forecast and actual reservations per day and food name over the latest ``days`` serving days.

    The forecast is made as on the eve of the first of them: it learns from foods served
    and reservations made before. It is made per offering, so a food on the menu twice that
    day is expected to draw twice as many. Foods without a name count as one dish.
    """
    start = foods.agg(F.date_sub(F.max(calendar_day("served_at")), days - 1)).first()[0]
    eve = F.lit(start).cast("date").cast("timestamp_ntz")
    counts = reservations.where(F.col("foodid").isNotNull()).groupBy("foodid").agg(
        F.count("id").alias("actual"), F.count(F.when(F.col("reserved_at") < eve, F.col("id"))).alias("known"))
    served = foods.where(F.col("served_at").isNotNull()).select("id", "name", calendar_day("served_at").alias("day"))
    dishes = served.where(F.col("name").isNotNull()).select("name").distinct().withColumn("dish", normal_dish_name("name"))
    offered = staged(
        served.join(counts, served["id"] == counts["foodid"], "left").join(dishes, "name", "left").select(
            "day", "name", F.coalesce("dish", F.lit("")).alias("dish"),
            F.coalesce("known", F.lit(0)).alias("reservations"), F.coalesce("actual", F.lit(0)).alias("actual")), "offered")
    expected = forecast_from_history(offered, start, days).select(F.col("food_name").alias("dish"), "day", "forecast_reservations")
    tested = offered.where(F.col("day") >= F.lit(start).cast("date")).groupBy("day", "name", "dish").agg(
        F.count(F.lit(1)).alias("offerings"), F.sum("actual").alias("actual"))
    return tested.join(expected, ["dish", "day"], "left").select(
        "day", F.col("name").alias("food_name"),
        F.coalesce(F.col("offerings") * F.col("forecast_reservations"), F.lit(0.0)).alias("forecast"), "actual")
