"""Health checks of the stored tables.

The integrity rules judge rows only as they arrive, and the stored tables were
filled before some rules existed, so stored rows may break any of them. These
audits find such rows. Group counts are partial aggregations (map-side
combine), so a key holding a large share of a table costs no more than others.
Searches for unknown references join with a written table of the known ids, so
that adaptive execution can split a busy student, or all NULLs, over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealflow.functions.columns import normal_dish_name
from mealflow.session import staged

RESERVATION_COLUMNS = ["id", "studentid", "foodid", "reserved_at"]


def _known(*names: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])


def _over_cap(df: DataFrame, keys: list[str], cap: int, count_name: str) -> DataFrame:
    return (
        df.where(_known(*keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > cap)
        .withColumn("excess", F.col(count_name) - F.lit(cap))
    )


def audit_duplicate_students(students: DataFrame) -> DataFrame:
    """Student numbers held by more than one row, with the number of distinct
    (first, last) name combinations among them (NULL counting as a value)."""
    return (
        students.where(F.col("studentid").isNotNull())
        .groupBy("studentid")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct(F.struct("first_name", "last_name")).alias("name_variants"),
        )
        .where(F.col("row_count") >= 2)
    )


def audit_student_total_cap(reservations: DataFrame, cap: int = 2) -> DataFrame:
    """Students holding more than ``cap`` stored reservations on any dates."""
    return _over_cap(reservations, ["studentid"], cap, "reservation_count")


def audit_food_slot_cap(foods: DataFrame, cap: int = 2) -> DataFrame:
    """Exact serving times held by more than ``cap`` food offerings."""
    return _over_cap(foods, ["served_at"], cap, "food_count")


def audit_student_slot_cap(reservations: DataFrame, cap: int = 2) -> DataFrame:
    """(student, exact reservation time) held by more than ``cap`` reservations."""
    return _over_cap(reservations, ["studentid", "reserved_at"], cap, "reservation_count")


def audit_food_day_cap(foods: DataFrame, cap: int = 2) -> DataFrame:
    """Serving days held by more than ``cap`` food offerings: the stored rows
    breaking the per-day reading of the slot rule."""
    by_day = foods.withColumn("day", F.to_date("served_at"))
    return _over_cap(by_day, ["day"], cap, "food_count")


def audit_student_day_cap(reservations: DataFrame, cap: int = 1) -> DataFrame:
    """(student, calendar day) holding more than ``cap`` stored reservations:
    the stored rows breaking the one-reservation-a-day reading of the rule."""
    by_day = reservations.withColumn("day", F.to_date("reserved_at"))
    return _over_cap(by_day, ["studentid", "day"], cap, "reservation_count")


def audit_low_inventory_foods(foods: DataFrame, minimum: int = 500) -> DataFrame:
    """Food offerings stocked below ``minimum``; a NULL inventory is never low."""
    return foods.where(F.col("inventory") < F.lit(minimum))


def _known_keys(df: DataFrame, column: str, alias: str, flag: str) -> DataFrame:
    # One row per distinct key, so a left join flags without multiplying rows.
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias(alias)).distinct().withColumn(
        flag, F.lit(True)
    )


def orphan_reservations(reservations: DataFrame, students: DataFrame, foods: DataFrame) -> DataFrame:
    """Reservations pointing to a student or a food that does not exist."""
    flagged = (
        # Hashing the known students spares sorting all reservations of a busy one.
        reservations.join(
            staged(_known_keys(students, "studentid", "studentid", "__s"), "known_ids").hint("shuffle_hash"), "studentid", "left")
        .join(staged(_known_keys(foods, "id", "foodid", "__f"), "known_ids"), "foodid", "left")
        .select(
            *RESERVATION_COLUMNS,
            (F.col("studentid").isNotNull() & F.col("__s").isNull()).alias("unknown_student"),
            (F.col("foodid").isNotNull() & F.col("__f").isNull()).alias("unknown_food"),
        )
    )
    return flagged.where(F.col("unknown_student") | F.col("unknown_food"))


def orphan_transfers(transfers: DataFrame, reservations: DataFrame) -> DataFrame:
    """Transfers whose original or new reservation does not exist."""
    ids = staged(reservations.where(F.col("id").isNotNull()).select("id").distinct(), "known_ids")
    flagged = (
        transfers.join(ids.select(F.col("id").alias("srcreservationid"), F.lit(True).alias("__s")),
                       "srcreservationid", "left")
        .join(ids.select(F.col("id").alias("dstreservationid"), F.lit(True).alias("__d")),
              "dstreservationid", "left")
        .select(
            "srcreservationid",
            "dstreservationid",
            "changed_at",
            (F.col("srcreservationid").isNotNull() & F.col("__s").isNull()).alias("unknown_source"),
            (F.col("dstreservationid").isNotNull() & F.col("__d").isNull()).alias("unknown_destination"),
        )
    )
    return flagged.where(F.col("unknown_source") | F.col("unknown_destination"))


def duplicate_reservation_rows(reservations: DataFrame) -> DataFrame:
    """Reservation rows stored more than once as exact copies (NULL equals NULL)."""
    return (
        reservations.groupBy(*RESERVATION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def distinct_reservations(reservations: DataFrame) -> DataFrame:
    """Reservations with exact repeated rows collapsed to one (NULL equals NULL)."""
    return reservations.select(*RESERVATION_COLUMNS).distinct()


def food_name_variants(foods: DataFrame) -> DataFrame:
    """Dish names spelled several ways that differ only by case, white space or
    Unicode form. The normal form is computed once per distinct spelling."""
    spellings = foods.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    return (
        spellings.withColumn("normal_name", normal_dish_name("name"))
        .groupBy("normal_name")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("rows").cast("bigint").alias("food_rows"))
        .where(F.col("spellings") >= 2)
    )


def _as_rows(totals: DataFrame, rules: list[str]) -> DataFrame:
    # One row per rule from a one-row DataFrame of totals named after the rules.
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    return totals.selectExpr(f"stack({len(rules)}, {pairs}) AS (rule, violating_rows)")


def _excess(n: Column, cap: int) -> Column:
    return F.greatest(n - F.lit(cap), F.lit(0))


def integrity_summary(
    students: DataFrame, foods: DataFrame, reservations: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Rows breaking each rule of the system, one row per rule (nine rows).

    Group rules count the rows beyond the cap; row rules count rows.
    Reservations are counted per student and per food before those counts are
    joined, so a student with a large share of all rows joins as one row.
    """
    known_students = _known_keys(students, "studentid", "known_student", "__s")
    known_foods = _known_keys(foods, "id", "known_food", "__f")
    per_student = (
        reservations.groupBy("studentid", "reserved_at").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("studentid").agg(
            F.sum("n").alias("n"),
            F.sum(F.when(_known("reserved_at"), _excess(F.col("n"), 2)).otherwise(F.lit(0))).alias("slot_excess"),
        )
        .where(F.col("studentid").isNotNull())
    )
    student_rules = per_student.join(known_students, F.col("studentid") == F.col("known_student"), "left").agg(
        F.sum(_excess(F.col("n"), 2)).alias("student_total_cap"),
        F.sum("slot_excess").alias("student_slot_cap"),
        F.sum(F.when(F.col("__s").isNull(), F.col("n"))).alias("unknown_student"),
    )
    per_food = reservations.where(F.col("foodid").isNotNull()).groupBy("foodid").agg(F.count(F.lit(1)).alias("n"))
    unknown_foods = per_food.join(known_foods, F.col("foodid") == F.col("known_food"), "left_anti").agg(
        F.sum("n").alias("unknown_food"))

    food_totals = (
        foods.groupBy("served_at")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("inventory") < 500, True)).alias("low"))
        .agg(
            F.sum(F.when(F.col("served_at").isNotNull(), _excess(F.col("n"), 2))).alias("food_slot_cap"),
            F.sum("low").alias("min_inventory"),
        )
    )
    student_totals = (
        students.where(F.col("studentid").isNotNull())
        .groupBy("studentid")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.sum(_excess(F.col("n"), 1)).alias("unique_student"))
    )
    ids = staged(reservations.where(F.col("id").isNotNull()).select("id").distinct(), "known_ids")
    unknown_end = (
        (F.col("srcreservationid").isNotNull() & F.col("__s").isNull())
        | (F.col("dstreservationid").isNotNull() & F.col("__d").isNull())
    )
    transfer_totals = (
        transfers.select("srcreservationid", "dstreservationid")
        .join(ids.select(F.col("id").alias("srcreservationid"), F.lit(True).alias("__s")), "srcreservationid", "left")
        .join(ids.select(F.col("id").alias("dstreservationid"), F.lit(True).alias("__d")), "dstreservationid", "left")
        .groupBy("srcreservationid", "dstreservationid")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(unknown_end, True)).alias("unknown"))
        .agg(
            F.sum(F.when(_known("srcreservationid", "dstreservationid"), _excess(F.col("n"), 1))).alias("unique_pair"),
            F.sum("unknown").alias("unknown_reservation"),
        )
    )
    parts = [
        _as_rows(student_totals, ["unique_student"]),
        _as_rows(food_totals, ["min_inventory", "food_slot_cap"]),
        _as_rows(student_rules, ["student_total_cap", "student_slot_cap", "unknown_student"]),
        _as_rows(unknown_foods, ["unknown_food"]),
        _as_rows(transfer_totals, ["unique_pair", "unknown_reservation"]),
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "rule", F.coalesce(F.col("violating_rows"), F.lit(0)).cast("bigint").alias("violating_rows")
    )
