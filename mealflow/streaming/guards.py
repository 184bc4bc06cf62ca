"""The integrity rules on a stream of incoming rows.

The stream must arrive in ascending ``seq``, cut into micro-batches in any
way. Stored rows enter as counts per key, computed once from a snapshot of the
stored table when the stream first starts, so later appends to the table are
not counted twice. Every micro-batch is judged by the batch rule, starting from
the counts of its own keys, so a key with a large share of the rows is treated
as in a batch: no task receives all of its rows.

Tables with one quota (students, transfers, foods after the inventory rule)
need no verdict history: a row is accepted exactly when the stored rows of its
key, the key's earlier eligible rows and its rank in its micro-batch stay
within the cap. A streaming aggregation keeps the per-key row count
(:func:`start_counted_stream`).

Reservations have two nested quotas, where earlier verdicts matter. The keys of
accepted rows, at most the total cap of them per student, are logged per
micro-batch; the next ones read the log for their own students
(:func:`start_nested_stream`).

Each micro-batch writes its verdicts to ``verdicts/epoch=<id>``, how many rows
got which verdict to ``tallies/epoch=<id>``, and then appends the accepted rows,
read back from there, to the stored table's ``batch=stream-<name>-<id>`` folder.
All replace their own folder on a replay, so every verdict and every accepted
row is written and counted exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mealflow import schemas
from mealflow.operators.guards import judge_with_counts, table_rules
from mealflow.session import dealt_by
from mealflow.streaming.common import epoch_path, frozen, logged_before, read_epochs

TALLY_SCHEMA = T.StructType([T.StructField("verdict", T.StringType()), T.StructField("row_count", T.LongType())])


def _known(names) -> F.Column:
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(n).isNotNull()
    return cond


def _summed(counts: DataFrame, keys: list[str]) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("__stored").alias("__stored"))


def _store(verdicts: DataFrame, table: str, root: str, epoch: int, target_path: str | None, name: str) -> DataFrame:
    """Write a micro-batch's verdicts, their tally and its accepted rows; returns the verdicts as written."""
    out = epoch_path(f"{root}/verdicts", epoch)
    verdicts.write.mode("overwrite").parquet(out)
    written = verdicts.sparkSession.read.schema(verdicts.schema).parquet(out)
    written.groupBy(F.coalesce("violation", F.lit("accepted")).alias("verdict")).agg(
        F.count(F.lit(1)).alias("row_count")
    ).write.mode("overwrite").parquet(epoch_path(f"{root}/tallies", epoch))
    if target_path is not None:
        stored_columns = [f.name for f in schemas.STORED[table].fields]
        written.where(F.col("violation").isNull()).select(*stored_columns).write.mode("overwrite").parquet(
            f"{target_path}/batch=stream-{name}-{epoch}"
        )
    return written


def start_nested_stream(
    incoming: DataFrame,
    table: str,
    existing: DataFrame,
    root: str,
    target_path: str | None = None,
    name: str = "stream",
    available_now: bool = True,
) -> StreamingQuery:
    """Start judging ``incoming`` for a table with two nested quotas.

    What earlier rows used up is kept as a table of the accepted rows' keys,
    logged under ``<root>/accepted``. A micro-batch reads the counts of its own
    keys, and one total per student, so that no task receives all the stored
    times of a busy student.
    """
    row_rules, quotas = table_rules(table)
    fine, coarse = quotas
    keys, coarse_keys = list(fine.keys), list(coarse.keys)
    spark = incoming.sparkSession
    stored = frozen(
        dealt_by(existing.withColumns(fine.keys).where(_known(coarse_keys)).select(*keys), *keys)
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("__stored")),
        f"{root}/snapshot/counts",
    )
    stored_totals = frozen(_summed(stored, coarse_keys), f"{root}/snapshot/totals")

    def write(batch: DataFrame, epoch: int) -> None:
        own_keys = batch.withColumns(fine.keys).where(_known(keys)).select(*keys).distinct()
        logged = logged_before(spark, f"{root}/accepted", epoch, stored.schema)
        counts = _summed(stored.unionByName(logged).join(own_keys, keys), keys)
        totals = _summed(stored_totals.unionByName(logged.select(*coarse_keys, "__stored")), coarse_keys)
        judged = judge_with_counts(batch, row_rules, quotas, counts, totals)
        written = _store(judged, table, root, epoch, target_path, name)
        accepted = written.where(F.col("violation").isNull()).withColumns(fine.keys).where(_known(coarse_keys))
        accepted.select(*keys, F.lit(1).cast("long").alias("__stored")).write.mode("overwrite").parquet(
            epoch_path(f"{root}/accepted", epoch)
        )

    writer = incoming.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_counted_stream(
    incoming: DataFrame,
    table: str,
    existing: DataFrame,
    root: str,
    target_path: str | None = None,
    name: str = "stream",
    available_now: bool = True,
) -> StreamingQuery:
    """Start judging ``incoming`` for a table with one quota, without Python state.

    Under a single quota a row is accepted exactly when the stored rows of its
    key, plus the key's earlier rows passing the row rules, plus its own rank
    in its micro-batch stay within the cap, whatever the earlier verdicts. So
    the state is a per-key row count kept by a streaming aggregation (JVM
    side); each micro-batch receives its rows together with the updated
    counts of their keys, and is judged by the batch rule with the stored
    plus earlier counts as the starting point.
    """
    row_rules, quotas = table_rules(table)
    if len(quotas) != 1:
        raise ValueError("counted streams need a table with exactly one quota")
    quota = quotas[0]
    keys = list(quota.keys)
    columns = incoming.columns
    stored = frozen(
        existing.withColumns(quota.keys).where(_known(keys)).groupBy(*keys).agg(F.count(F.lit(1)).alias("__stored")),
        f"{root}/snapshot/counts",
    )
    if row_rules:
        passes = F.coalesce(*[F.when(r.breaks, F.lit(False)) for r in row_rules], F.lit(True))
    else:
        passes = F.lit(True)
    rows = incoming.withColumns(quota.keys)
    key = F.struct(*[F.col(k) for k in keys]).alias("__k")
    totals = (
        rows.where(passes & _known(keys))
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("__total"))
        .select(F.lit(True).alias("__is_total"), "__k", "__total",
                F.lit(None).cast(incoming.schema).alias("__r"))
    )
    raw = rows.select(F.lit(False).alias("__is_total"), key, F.lit(None).cast("long").alias("__total"),
                      F.struct(*columns).alias("__r"))

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        batch_rows = batch.where(~F.col("__is_total")).select("__r.*")
        in_batch = (
            batch_rows.withColumns(quota.keys)
            .where(passes & _known(keys))
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("__n"))
        )
        earlier = (
            batch.where(F.col("__is_total"))
            .select("__k.*", "__total")
            .join(in_batch, keys)
            .select(*keys, (F.col("__total") - F.col("__n")).alias("__stored"))
        )
        counts = (
            stored.join(in_batch, keys, "left_semi").unionByName(earlier).groupBy(*keys).agg(F.sum("__stored").alias("__stored"))
        )
        _store(judge_with_counts(batch_rows, row_rules, quotas, counts), table, root, epoch, target_path, name)
        batch.unpersist()

    writer = (
        totals.unionByName(raw)
        .writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_guard_stream(
    incoming: DataFrame,
    table: str,
    existing: DataFrame,
    root: str,
    target_path: str | None = None,
    name: str = "stream",
    available_now: bool = True,
) -> StreamingQuery:
    """Start judging ``incoming`` under the rules of ``table``.

    Verdicts go to ``<root>/verdicts``; accepted rows are appended to the
    table folder ``target_path`` (see :mod:`mealflow.plans.ingest`) when given.
    The checkpoint lives in ``<root>/checkpoint``; restarting with the same
    ``root`` resumes where the stream stopped.
    """
    start = start_counted_stream if len(table_rules(table)[1]) == 1 else start_nested_stream
    return start(incoming, table, existing, root, target_path, name, available_now)


def read_verdicts(spark, root: str, incoming_schema) -> DataFrame:
    """Every verdict written so far by a guard stream with this ``root``."""
    return read_epochs(spark, f"{root}/verdicts", schemas.verdict_schema(incoming_schema))


def start_admission_streams(
    incoming: dict[str, DataFrame], stored: dict[str, DataFrame], root: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Judge several incoming batches (by name) at once, each on a stream of its own under ``<root>/<batch>``."""
    return [
        start_guard_stream(rows, schemas.TARGET_OF[name], stored[schemas.TARGET_OF[name]], f"{root}/{name}", available_now=available_now)
        for name, rows in incoming.items()
    ]


def read_admission_summary(spark, root: str) -> DataFrame:
    """Rows so far per incoming batch and verdict, 0 where there is none yet.

    Reads the tallies of :func:`start_admission_streams`, a few rows per
    micro-batch. A replayed micro-batch replaces its tally, so nothing counts twice.
    """
    every, counted = [], None
    for name, table in schemas.TARGET_OF.items():
        row_rules, quotas = table_rules(table)
        every += [(name, verdict) for verdict in ["accepted", *[rule.violation for rule in [*row_rules, *quotas]]]]
        tally = read_epochs(spark, f"{root}/{name}/tallies", TALLY_SCHEMA).withColumn("batch", F.lit(name))
        counted = tally if counted is None else counted.unionByName(tally)
    totals = counted.groupBy("batch", "verdict").agg(F.sum("row_count").alias("row_count"))
    return spark.createDataFrame(every, "batch string, verdict string").join(totals, ["batch", "verdict"], "left").select(
        "batch", "verdict", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )
