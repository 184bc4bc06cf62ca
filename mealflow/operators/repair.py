"""Stored tables put right: reservations that still stand, dishes with one
spelling, and copies without repeated keys or dangling references.

Both keep the cost of a busy key down. Transfers are reduced to one fate per
reservation before any join. Repeated keys are found by ranking only the first
row of each key, which Spark limits on every partition before the shuffle, and
joins have a written table on each side, so that adaptive execution can split
a key that holds a large share of the rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealflow.functions.columns import clean_dish_name, normal_dish_name
from mealflow.session import staged

UNKNOWN_REFERENCE = "unknown_reference"
REPEATED_KEY = "repeated_key"


# -- reservations that still stand ----------------------------------------------


def given_up_reservations(transfers: DataFrame) -> DataFrame:
    """Ids of reservations whose latest transfer moved them away.

    Transfers with a NULL id, or from a reservation to itself, say nothing. A
    transfer without a time counts as later than any other. When the latest
    time both moves a reservation away and back, it is given up.
    """
    ends = (
        transfers.where(F.col("srcreservationid") != F.col("dstreservationid"))
        .select(
            F.explode(F.array(
                F.struct(F.col("srcreservationid").alias("id"), F.lit(True).alias("moved_away")),
                F.struct(F.col("dstreservationid").alias("id"), F.lit(False).alias("moved_away")),
            )).alias("end"),
            "changed_at",
        )
    )
    latest = F.max(F.struct(F.col("changed_at").isNull().alias("undated"), "changed_at", "end.moved_away"))
    return ends.groupBy("end.id").agg(latest.alias("latest")).where("latest.moved_away").select("id")


def standing_reservations(reservations: DataFrame, transfers: DataFrame) -> DataFrame:
    """Reservations that still stand once all transfers are applied, rows unchanged.

    Rows sharing an id share its fate; rows without an id stand.
    """
    return reservations.join(staged(given_up_reservations(transfers), "given_up"), "id", "left_anti")


# -- unique keys and known references ---------------------------------------------


@dataclass(frozen=True)
class TableKeys:
    """What a table must satisfy: ``key`` is unique, and each column of
    ``references`` holds a value of the named (table, column)."""

    key: tuple[str, ...]
    references: dict[str, tuple[str, str]] = field(default_factory=dict)


#: In an order that puts every table after those it refers to.
TABLE_KEYS = {
    "students": TableKeys(("studentid",)),
    "foods": TableKeys(("id",)),
    "reservations": TableKeys(("id",), {"studentid": ("students", "studentid"), "foodid": ("foods", "id")}),
    "transfers": TableKeys(
        ("srcreservationid", "dstreservationid"),
        {"srcreservationid": ("reservations", "id"), "dstreservationid": ("reservations", "id")},
    ),
}


def _known(columns) -> Column:
    return reduce(Column.__and__, [F.col(c).isNotNull() for c in columns])


def flag_unknown(rows: DataFrame, references: dict[str, DataFrame], flag: str) -> DataFrame:
    """``rows`` plus ``flag``: whether some reference has no counterpart.

    ``references`` maps a column to a one-column table of distinct known values.
    A NULL refers to nothing, so it is never unknown.
    """
    columns, unknown = rows.columns, F.lit(False)
    for number, (column, values) in enumerate(references.items()):
        found = f"__found_{number}"
        values = values.toDF(column).withColumn(found, F.lit(True))
        rows = rows.join(values, column, "left")
        unknown = unknown | (F.col(column).isNotNull() & F.col(found).isNull())
    return rows.select(*columns, unknown.alias(flag))


def first_of_each_key(rows: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """One row per value of ``key``, the least one; rows with a NULL in it all stay."""
    least = Window.partitionBy(*key).orderBy(*rows.columns)
    first = rows.where(_known(key)).withColumn("__rank", F.row_number().over(least)).where("__rank = 1").drop("__rank")
    return first.unionByName(rows.where(~_known(key)))


def repair_tables(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write repaired copies of ``tables`` to ``path`` and return what was removed, per table.

    Rows with an unknown reference go first; references are judged against the
    repaired copies, so that a removal carries over to the tables that point at
    it. Of the remaining rows sharing a key, one stays. ``<path>/<table>`` holds
    the rows kept and ``<path>/quarantine/<table>`` the removed ones with their
    ``reason``. The given tables are only read, and ``path`` must be new.
    """
    kept, counted = {}, []
    for name, keys in TABLE_KEYS.items():
        rows = tables[name]
        spark, columns = rows.sparkSession, rows.columns
        if keys.references:
            known = {
                column: kept[table].where(F.col(parent).isNotNull()).select(parent)
                for column, (table, parent) in keys.references.items()
            }
            judged = staged(flag_unknown(rows, known, "__unknown"), f"repair_{name}")
            dangling, rows = judged.where("__unknown").select(*columns), judged.where("NOT __unknown").select(*columns)
        else:
            dangling = rows.limit(0)
        first_of_each_key(rows, keys.key).write.parquet(f"{path}/{name}")
        kept[name] = spark.read.schema(rows.schema).parquet(f"{path}/{name}")
        removed = dangling.withColumn("reason", F.lit(UNKNOWN_REFERENCE)).unionByName(
            rows.exceptAll(kept[name]).withColumn("reason", F.lit(REPEATED_KEY))
        )
        removed.write.parquet(f"{path}/quarantine/{name}")
        removed = spark.read.schema(removed.schema).parquet(f"{path}/quarantine/{name}")
        table_name = F.lit(name).alias("table_name")
        counted += [
            tables[name].select(table_name, F.lit("in").alias("part")),
            removed.select(table_name, F.col("reason").alias("part")),
            kept[name].select(table_name, F.lit("kept").alias("part")),
            spark.range(1).select(table_name, F.lit(None).cast("string").alias("part")),  # a row for an empty table, too
        ]
    return reduce(DataFrame.unionByName, counted).groupBy("table_name").agg(
        F.count_if(F.col("part") == "in").alias("rows_in"),
        F.count_if(F.col("part") == UNKNOWN_REFERENCE).alias(UNKNOWN_REFERENCE),
        F.count_if(F.col("part") == REPEATED_KEY).alias(REPEATED_KEY),
        F.count_if(F.col("part") == "kept").alias("rows_kept"),
    )


# -- one spelling per dish -----------------------------------------------------------


def unify_food_names(foods: DataFrame) -> DataFrame:
    """``foods`` with every dish under its most frequent clean name; all other columns unchanged.

    Names that differ only by case, white space or Unicode form are one dish. At
    a tie the first name in code point order is taken. Names are compared once
    per distinct spelling.
    """
    spellings = staged(
        foods.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
        .withColumns({"clean": clean_dish_name("name"), "dish": normal_dish_name("name")}), "dish_spellings")
    forms = spellings.groupBy("dish", "clean").agg(F.sum("n").alias("n"))
    best = forms.groupBy("dish").agg(F.min(F.struct((-F.col("n")).alias("rank"), "clean")).alias("best"))
    renamed = staged(spellings.join(best, "dish").select("name", F.col("best.clean").alias("unified")), "dish_names")
    return foods.join(renamed, "name", "left").select(*[F.col("unified").alias("name") if c == "name" else c for c in foods.columns])
