"""Reports over students, foods, reservations and transfers.

Every function takes DataFrames and returns a lazy DataFrame; nothing is
collected. Reports that only need per-food reservation counts aggregate
``reservations`` by ``foodid`` first (:func:`reservations_per_food`), so the
large table is reduced map-side before any shuffle, and the join that follows
is between two tables of at most one row per food offering.

A "pair" is a (reservations row, foods row) with ``reservations.foodid =
foods.id``; repeated rows and repeated ids make extra pairs, and NULL ids never
match. Days are calendar dates of ``foods.served_at`` unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealflow.functions.columns import (
    calendar_day,
    full_name,
    month_of,
    on_day,
    seconds_between,
)
from mealflow.session import dealt_by, staged

MONEY = "decimal(22,2)"


def reservations_per_food(reservations: DataFrame) -> DataFrame:
    """Per non-NULL ``foodid``: ``pairs`` (rows) and ``reserved`` (rows with an id).

    ``pairs`` weighs prices (every pair counts for revenue); ``reserved`` is the
    reservation count of the reports, which ignores NULL reservation ids.
    """
    return (
        reservations.where(F.col("foodid").isNotNull())
        .groupBy("foodid")
        .agg(F.count(F.lit(1)).alias("pairs"), F.count("id").alias("reserved"))
    )


def _foods_with_counts(foods: DataFrame, reservations: DataFrame, how: str = "inner") -> DataFrame:
    return _join_counts(foods, reservations_per_food(reservations), how)


def _join_counts(foods: DataFrame, per_food: DataFrame, how: str = "inner") -> DataFrame:
    return foods.join(per_food, foods["id"] == per_food["foodid"], how)


def _revenue(price_col: str = "price", pairs_col: str = "pairs"):
    # Each food price counts once per pair; NULL prices are skipped and an
    # all-NULL group stays NULL, as SQL SUM does.
    return F.sum(F.col(price_col) * F.col(pairs_col)).cast(MONEY)


def reservation_counts(foods: DataFrame, reservations: DataFrame, day=None) -> DataFrame:
    """Reservations per food name, over the foods served on ``day``.

    ``day`` defaults to the current date. Offerings sharing a name merge; names
    are compared exactly. Columns: ``food_name, reservation_count``.
    """
    day_foods = foods.where(on_day("served_at", day)).select("id", "name")
    return (
        _foods_with_counts(day_foods, reservations)
        .groupBy(F.col("name").alias("food_name"))
        .agg(F.sum("reserved").cast("bigint").alias("reservation_count"))
    )


def daily_roster(students: DataFrame, reservations: DataFrame, foods: DataFrame, day=None) -> DataFrame:
    """Students, their reservations and the reserved foods, for foods served on ``day``.

    One row per (student row, reservation row, food row) combination; nothing
    is deduplicated.
    """
    day_foods = foods.where(on_day("served_at", day)).select(
        F.col("id").alias("foodid"),
        F.col("name").alias("food_name"),
        "served_at",
        "price",
        "inventory",
    )
    booked = reservations.select(
        F.col("id").alias("reservation_id"), "studentid", "foodid", "reserved_at"
    ).join(day_foods, "foodid")
    return students.join(booked, "studentid").select(
        "studentid",
        "first_name",
        "last_name",
        "reservation_id",
        "foodid",
        "reserved_at",
        "food_name",
        "served_at",
        "price",
        "inventory",
    )


def recent_transfers(transfers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most recent transfers, newest first.

    A NULL ``changed_at`` ranks as newest; ties go by source then destination
    id, ascending with NULLs last. Planned as a top-k, without a full sort.
    """
    return transfers.select("srcreservationid", "dstreservationid", "changed_at").orderBy(
        F.col("changed_at").desc_nulls_first(),
        F.col("srcreservationid").asc_nulls_last(),
        F.col("dstreservationid").asc_nulls_last(),
    ).limit(n)


def daily_revenue(foods: DataFrame, reservations: DataFrame, day=None) -> DataFrame:
    """Total price of the foods reserved, over the foods served on ``day``.

    Always one row; ``daily_revenue`` is NULL (not 0) when no pair has a price.
    """
    day_foods = foods.where(on_day("served_at", day)).select("id", "price")
    return _foods_with_counts(day_foods, reservations).agg(_revenue().alias("daily_revenue"))


def remaining_inventory(foods: DataFrame, reservations: DataFrame) -> DataFrame:
    """Each food offering's inventory less all its reservations, on any date.

    One row per foods row. The result may be negative and is NULL when the
    inventory is NULL.
    """
    return _remaining(foods, reservations).select("food_name", "remaining_count")


def remaining_inventory_for_day(foods: DataFrame, reservations: DataFrame, day=None) -> DataFrame:
    """As :func:`remaining_inventory`, deducting only reservations made on ``day``."""
    return remaining_inventory(foods, reservations.where(on_day("reserved_at", day)))


def _remaining(foods: DataFrame, reservations: DataFrame) -> DataFrame:
    return remaining_from_food_counts(foods, reservations_per_food(reservations))


def remaining_from_food_counts(foods: DataFrame, per_food: DataFrame) -> DataFrame:
    """Remaining inventory per foods row from counts already made per food."""
    reserved = F.coalesce(F.col("reserved"), F.lit(0)).cast("bigint")
    return _join_counts(foods, per_food, "left").select(
        "id",
        F.col("name").alias("food_name"),
        "served_at",
        "inventory",
        reserved.alias("reservation_count"),
        (F.col("inventory").cast("bigint") - reserved).alias("remaining_count"),
    )


def oversold_foods(foods: DataFrame, reservations: DataFrame) -> DataFrame:
    """Food offerings whose reservations exceed their inventory (remaining below 0)."""
    return _remaining(foods.where(F.col("inventory").isNotNull()), reservations).where(
        F.col("remaining_count") < 0
    )


def food_fill_rate(foods: DataFrame, reservations: DataFrame) -> DataFrame:
    """Share of each offering's inventory taken by its reservations (above 1 when oversold)."""
    return (
        _remaining(foods.where(F.col("inventory") > 0), reservations)
        .withColumn("fill_rate", F.col("reservation_count") / F.col("inventory"))
        .select("id", "food_name", "served_at", "inventory", "reservation_count", "fill_rate")
    )


def student_foods(students: DataFrame, reservations: DataFrame, foods: DataFrame) -> DataFrame:
    """Every student name paired with each food name they reserved, over all time.

    Duplicates stay; a NULL name part makes the student name NULL.
    """
    named = students.select("studentid", full_name("first_name", "last_name").alias("student_name"))
    dishes = foods.select(F.col("id").alias("foodid"), F.col("name").alias("food_name"))
    return (
        reservations.select("studentid", "foodid")
        .join(dishes, "foodid")
        .join(named.hint("shuffle_hash"), "studentid")  # hashed, so that a busy student's rows are not sorted
        .select("student_name", "food_name")
    )


def reservation_changes(
    transfers: DataFrame, reservations: DataFrame, foods: DataFrame, students: DataFrame
) -> DataFrame:
    """For each transfer: the owner of the original reservation, the original
    food and the new food. One hop; any NULL or unknown link drops the row."""
    src = reservations.select(
        F.col("id").alias("srcreservationid"), "studentid", F.col("foodid").alias("src_foodid")
    )
    dst = reservations.select(F.col("id").alias("dstreservationid"), F.col("foodid").alias("dst_foodid"))
    original = foods.select(F.col("id").alias("src_foodid"), F.col("name").alias("original_food"))
    new = foods.select(F.col("id").alias("dst_foodid"), F.col("name").alias("new_food"))
    owners = students.select("studentid", full_name("first_name", "last_name").alias("student_name"))
    return (
        transfers.select("srcreservationid", "dstreservationid")
        .join(src, "srcreservationid")
        .join(dst, "dstreservationid")
        .join(original, "src_foodid")
        .join(new, "dst_foodid")
        .join(owners, "studentid")
        .select("studentid", "student_name", "original_food", "new_food")
    )


def student_lookup(students: DataFrame, studentid: int = 1001) -> DataFrame:
    """Every stored row of one student; the filter reaches the Parquet scan."""
    return students.where(F.col("studentid") == F.lit(studentid).cast("bigint"))


def duplicate_transfer_pairs(transfers: DataFrame) -> DataFrame:
    """Ordered (source, destination) pairs logged more than once; NULL members never pair."""
    return (
        transfers.where(F.col("srcreservationid").isNotNull() & F.col("dstreservationid").isNotNull())
        .groupBy("srcreservationid", "dstreservationid")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") >= 2)
    )


def reservation_counts_by_day(foods: DataFrame, reservations: DataFrame) -> DataFrame:
    """Reservation counts per (serving day, food name) for the whole history."""
    return counts_by_day_from_food_counts(foods, reservations_per_food(reservations))


def counts_by_day_from_food_counts(foods: DataFrame, per_food: DataFrame) -> DataFrame:
    """:func:`reservation_counts_by_day` from counts already made per food
    (``foodid, pairs, reserved``), e.g. by a streaming aggregation."""
    served = foods.where(F.col("served_at").isNotNull()).select(
        "id", "name", calendar_day("served_at").alias("day")
    )
    return (
        _join_counts(served, per_food)
        .groupBy("day", F.col("name").alias("food_name"))
        .agg(F.sum("reserved").cast("bigint").alias("reservation_count"))
    )


def revenue_by_day(foods: DataFrame, reservations: DataFrame) -> DataFrame:
    """Revenue and reservation count for every serving day."""
    return revenue_by_day_from_food_counts(foods, reservations_per_food(reservations))


def revenue_by_day_from_food_counts(foods: DataFrame, per_food: DataFrame) -> DataFrame:
    """:func:`revenue_by_day` from counts already made per food."""
    served = foods.where(F.col("served_at").isNotNull()).select(
        "id", "price", calendar_day("served_at").alias("day")
    )
    return (
        _join_counts(served, per_food)
        .groupBy("day")
        .agg(_revenue().alias("daily_revenue"), F.sum("reserved").cast("bigint").alias("reservation_count"))
    )


def revenue_by_month(foods: DataFrame, reservations: DataFrame) -> DataFrame:
    """Revenue and reservation count per serving month (``YYYY-MM``)."""
    served = foods.where(F.col("served_at").isNotNull()).select(
        "id", "price", month_of("served_at").alias("month")
    )
    return (
        _foods_with_counts(served, reservations)
        .groupBy("month")
        .agg(_revenue().alias("revenue"), F.sum("reserved").cast("bigint").alias("reservation_count"))
    )


def top_foods_by_month(foods: DataFrame, reservations: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` most reserved food names of each serving month, keeping ties."""
    served = foods.where(F.col("served_at").isNotNull() & F.col("name").isNotNull()).select(
        "id", "name", month_of("served_at").alias("month")
    )
    counts = (
        _foods_with_counts(served, reservations)
        .groupBy("month", F.col("name").alias("food_name"))
        .agg(F.sum("reserved").cast("bigint").alias("reservation_count"))
    )
    by_count = Window.partitionBy("month").orderBy(F.col("reservation_count").desc())
    return counts.withColumn("rank", F.rank().over(by_count)).where(F.col("rank") <= top)


def student_spend(reservations: DataFrame, foods: DataFrame) -> DataFrame:
    """Per student: reservations, priced pairs and the total price, over all time.

    Reservations are counted per (student, food) and foods per id before the
    join, so repeated rows never multiply the join's input. The prices are
    written first, so that the join can split reservations without a food.
    """
    per_pair = (
        dealt_by(reservations.where(F.col("studentid").isNotNull()).select("studentid", "foodid"), "studentid", "foodid")
        .groupBy("studentid", "foodid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    prices = staged(
        foods.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.count("price").alias("priced"), F.sum("price").alias("price_sum")),
        "food_prices",
    )
    totals = (
        per_pair.join(prices, per_pair["foodid"] == prices["id"], "left")
        .groupBy("studentid")
        .agg(
            F.sum("n").cast("bigint").alias("reservation_count"),
            F.sum(F.col("n") * F.coalesce(F.col("priced"), F.lit(0))).cast("bigint").alias("priced_count"),
            F.sum(F.col("n") * F.col("price_sum")).alias("spent"),
        )
    )
    return totals.select(
        "studentid",
        "reservation_count",
        "priced_count",
        F.when(F.col("priced_count") > 0, F.col("spent")).cast(MONEY).alias("total_spent"),
    )


def daily_summary(foods: DataFrame, reservations: DataFrame) -> DataFrame:
    """One row per serving day: offerings, reservations, distinct students,
    revenue and oversold offerings (remaining below 0 over all reservations)."""
    served = foods.where(F.col("served_at").isNotNull()).select(
        "id", "price", "inventory", calendar_day("served_at").alias("day")
    )
    reserved = F.coalesce(F.col("reserved"), F.lit(0))
    per_day = (
        _foods_with_counts(served, reservations, "left")
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("foods_served"),
            F.sum(reserved).cast("bigint").alias("reservation_count"),
            _revenue().alias("revenue"),
            F.count(F.when(F.col("inventory") - reserved < 0, True)).alias("oversold_foods"),
        )
    )
    visits = (
        reservations.where(F.col("foodid").isNotNull() & F.col("studentid").isNotNull())
        # Hashing the foods spares sorting all reservations.
        .join(served.select(F.col("id").alias("foodid"), "day").distinct().hint("shuffle_hash"), "foodid")
        .select("day", "studentid")
    )
    students_per_day = (
        dealt_by(visits, "day", "studentid").distinct()
        .groupBy("day")
        .agg(F.count("studentid").alias("distinct_students"))
    )
    return per_day.join(students_per_day, "day", "left").select(
        "day",
        "foods_served",
        "reservation_count",
        F.coalesce(F.col("distinct_students"), F.lit(0)).cast("bigint").alias("distinct_students"),
        "revenue",
        "oversold_foods",
    )


def transfer_activity_by_student(transfers: DataFrame, reservations: DataFrame) -> DataFrame:
    """Per student: transfers moving their reservations away, and landing on them.

    Transfers are counted per reservation id on each end first, then joined
    once with the reservation owners.
    """
    ends = (
        transfers.select(F.col("srcreservationid").alias("rid"), F.lit(1).alias("o"), F.lit(0).alias("i"))
        .unionByName(
            transfers.select(F.col("dstreservationid").alias("rid"), F.lit(0).alias("o"), F.lit(1).alias("i"))
        )
        .where(F.col("rid").isNotNull())
        .groupBy("rid")
        .agg(F.sum("o").alias("o"), F.sum("i").alias("i"))
    )
    owners = reservations.where(F.col("studentid").isNotNull()).select(F.col("id").alias("rid"), "studentid")
    return (
        ends.join(owners, "rid")
        .groupBy("studentid")
        .agg(F.sum("o").cast("bigint").alias("transfers_out"), F.sum("i").cast("bigint").alias("transfers_in"))
    )


def cross_student_transfers(transfers: DataFrame, reservations: DataFrame) -> DataFrame:
    """Transfers that moved a reservation from one student to another."""
    src = reservations.where(F.col("studentid").isNotNull()).select(
        F.col("id").alias("srcreservationid"), F.col("studentid").alias("from_studentid")
    )
    dst = reservations.where(F.col("studentid").isNotNull()).select(
        F.col("id").alias("dstreservationid"), F.col("studentid").alias("to_studentid")
    )
    return (
        transfers.join(src, "srcreservationid")
        .join(dst, "dstreservationid")
        .where(F.col("from_studentid") != F.col("to_studentid"))
        .select("srcreservationid", "dstreservationid", "changed_at", "from_studentid", "to_studentid")
    )


def late_reservations(reservations: DataFrame, foods: DataFrame) -> DataFrame:
    """Reservations recorded after their food was served, with the delay in seconds."""
    served = foods.where(F.col("served_at").isNotNull()).select(F.col("id").alias("foodid"), "served_at")
    return (
        reservations.where(F.col("reserved_at").isNotNull())
        .join(served, "foodid")
        .where(F.col("reserved_at") > F.col("served_at"))
        .select(
            "id",
            "studentid",
            "foodid",
            "reserved_at",
            "served_at",
            seconds_between("served_at", "reserved_at").alias("late_seconds"),
        )
    )


def unreserved_portions_by_day(foods: DataFrame, reservations: DataFrame) -> DataFrame:
    """Per serving day: portions stocked, portions reserved and portions left
    unreserved, the likely waste to plan the next stock against.

    Over the day's offerings with a known inventory; ``reserved_portions``
    counts reservations with an id on any date, and an oversold offering
    leaves 0 unreserved (never a negative amount).
    """
    stocked = foods.where(F.col("served_at").isNotNull() & F.col("inventory").isNotNull())
    remaining = remaining_from_food_counts(stocked, reservations_per_food(reservations))
    return remaining.groupBy(calendar_day("served_at").alias("day")).agg(
        F.count(F.lit(1)).alias("offerings"),
        F.sum("inventory").cast("bigint").alias("stocked_portions"),
        F.sum("reservation_count").cast("bigint").alias("reserved_portions"),
        F.sum(F.greatest(F.col("remaining_count"), F.lit(0))).cast("bigint").alias("unreserved_portions"),
    )
