"""Arrival-order checks on a batch of reservation requests.

Both are exact and need no single ordering of the whole batch:

* :func:`first_arrivals` keeps the first row of each reservation id, a top-1
  per id that Spark limits on each partition before shuffling;
* :func:`late_requests` needs, per row, the latest time among all earlier rows
  (a running maximum in ``seq`` order), found in two passes. The requests are
  dealt into ranges of ``seq`` with about equally many rows, however far apart
  their values lie, and written. Then each range's maximum comes from one
  aggregation, the maxima of all earlier ranges from a window over one row per
  range, and the maximum within a range from a window over its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealflow.functions.columns import seconds_between, wall_clock
from mealflow.session import staged

REQUEST_COLUMNS = ["seq", "id", "studentid", "foodid", "reserved_at"]


def first_arrivals(requests: DataFrame) -> DataFrame:
    """Every row with a NULL id, plus the smallest-seq row of each id."""
    first = Window.partitionBy("id").orderBy("seq")
    keyed = (
        requests.where(F.col("id").isNotNull())
        .withColumn("__rn", F.row_number().over(first))
        .where(F.col("__rn") == 1)
        .drop("__rn")
    )
    return keyed.unionByName(requests.where(F.col("id").isNull()))


def in_ranges(requests: DataFrame) -> DataFrame:
    """``requests`` with the number of their range of ``seq``, ascending, as ``__range``."""
    return staged(requests.repartitionByRange("seq").withColumn("__range", F.spark_partition_id()), "request_ranges")


def late_requests(
    requests: DataFrame, allowed_seconds: int = 3600, high_mark_before: dt.datetime | None = None
) -> DataFrame:
    """Requests timed more than ``allowed_seconds`` before the latest earlier request.

    ``high_mark`` is the latest non-NULL ``reserved_at`` among rows with a
    smaller ``seq`` (and ``high_mark_before``, the mark carried in from
    earlier rows not in ``requests``). Rows with a NULL time are never late
    and do not move the mark.
    """
    timed = in_ranges(requests.where(F.col("reserved_at").isNotNull()).select(*REQUEST_COLUMNS))
    earlier_ranges = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    range_marks = (
        timed.groupBy("__range")
        .agg(F.max("reserved_at").alias("__max"))
        .withColumn("__before", F.max("__max").over(earlier_ranges))
        .select("__range", "__before")
    )
    earlier_rows = Window.partitionBy("__range").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    carried = wall_clock(high_mark_before)
    marked = (
        timed.withColumn("__within", F.max("reserved_at").over(earlier_rows))
        .join(range_marks, "__range")
        .withColumn("high_mark", F.greatest(F.col("__before"), F.col("__within"), carried))
    )
    limit = F.col("high_mark") - F.make_interval(secs=F.lit(allowed_seconds))
    return marked.where(F.col("reserved_at") < limit).select(
        *REQUEST_COLUMNS,
        "high_mark",
        seconds_between("reserved_at", "high_mark").cast("bigint").alias("lateness_seconds"),
    )
