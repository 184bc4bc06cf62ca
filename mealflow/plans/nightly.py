"""The nightly load: four incoming batches into the stored tables, then the
summaries of the serving days they changed.

Everything lives under one folder: the stored tables as ``<root>/<table>``,
rejected rows as ``<root>/quarantine/<table>``, verdicts as
``<root>/verdicts/<table>`` and one published summary folder per serving day
under ``<root>/daily_summary``. Every step writes folders named by the load or
by the day and replaces only those, so a load that stopped anywhere is simply
run again with the same name: verdicts already written are reused, each
accepted row ends up stored once, and every changed day is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealflow import schemas
from mealflow.functions.columns import calendar_day
from mealflow.operators import reports
from mealflow.plans import ingest, layout
from mealflow.sources.tables import conform


def changed_days(spark: SparkSession, root: str, load: str) -> DataFrame:
    """Serving days with a food offering, or a reservation for one, that ``load`` stored."""
    foods = ingest.read_stored(spark, f"{root}/foods", "foods").where(F.col("served_at").isNotNull())
    new_foods = ingest.read_appended(spark, f"{root}/foods", "foods", load)
    reserved = ingest.read_appended(spark, f"{root}/reservations", "reservations", load).select(F.col("foodid").alias("id"))
    days = new_foods.where(F.col("served_at").isNotNull()).select("served_at").unionByName(
        foods.join(reserved, "id", "left_semi").select("served_at")
    )
    return days.select(calendar_day("served_at").alias("day")).distinct()


def summaries_of_days(foods: DataFrame, reservations: DataFrame, days: DataFrame) -> DataFrame:
    """:func:`mealflow.operators.reports.daily_summary` for ``days`` only.

    Reservations for other days' foods find no partner there, so they need no join of their own.
    """
    foods = foods.withColumn("day", calendar_day("served_at")).join(days, "day", "left_semi").drop("day")
    return reports.daily_summary(foods, reservations)


def nightly_load(batches: dict[str, DataFrame], root: str, load: str) -> DataFrame:
    """Run (or resume) the load named ``load``; returns the summaries of the days it changed.

    ``batches`` maps all four batch names to their rows. If one does not conform
    to its declared schema, :class:`mealflow.sources.tables.SchemaMismatch` is
    raised before anything is stored. Rejected rows are quarantined.
    """
    batches = {name: conform(batches[name], schema, name, strict=True) for name, schema in schemas.INCOMING.items()}
    for name, batch in batches.items():
        table = schemas.TARGET_OF[name]
        ingest.guarded_append(
            batch, table, f"{root}/{table}", f"{root}/quarantine/{table}", f"{root}/verdicts/{table}", load)
    spark = batch.sparkSession
    days = layout.write_table(changed_days(spark, root, load), f"{root}/changed_days/load={load}")
    summary = summaries_of_days(
        ingest.read_stored(spark, f"{root}/foods", "foods"),
        ingest.read_stored(spark, f"{root}/reservations", "reservations"), days)
    layout.publish_by_day(summary, f"{root}/daily_summary")
    published = layout.read_published(spark, f"{root}/daily_summary", schema=summary.schema)
    return published.join(days, "day", "left_semi").select(*summary.columns)
