"""Helpers that the operators share: saved intermediates, small sides of joins, text columns."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealflow.session import ensure_checkpoint_dir, run_folder

#: Rows up to which a narrow side of a join (ids and hashes only) is sent to every task,
#: about 60 MB; a larger side is joined by a shuffle.
SMALL_ROWS = 2_000_000
#: Tables written by this process, by the frame that reads each.
_WRITTEN: dict[int, tuple[DataFrame, str]] = {}


def short_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers 500 rows at a time, so that long ones don't fill their memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")


def tidy(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run``, returning freed memory to the system when a task's batches end.

    Python workers outlive tasks. What one operator no longer uses would otherwise stay with
    them while the next one runs.
    """

    @functools.wraps(run)
    def tidied(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
        if trim:
            trim(0)

    return tidied


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    short_batches(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def saved(frame: DataFrame) -> DataFrame:
    """The frame, computed once and written to the shared checkpoint folder."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def written(frame: DataFrame, name: str) -> DataFrame:
    """The frame as a Parquet table under the shared folder, read back.

    Spark knows the table's size, and its rows are not tied to the grouping that made them,
    so a later join can broadcast it when small and split its hot keys when not.
    """
    path = run_folder(frame.sparkSession, name)
    frame.write.parquet(path)
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _WRITTEN[id(table)] = table, path
    return table


def discard(*frames: DataFrame) -> None:
    """Remove tables of ``written`` that later steps don't read."""
    for frame in frames:
        folder = frame.sparkSession._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(id(frame))[1])
        folder.getFileSystem(frame.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def narrow_side(frame: DataFrame) -> DataFrame:
    """A saved frame of ids and hashes, marked for broadcasting only if it is small."""
    return F.broadcast(frame) if frame.count() <= SMALL_ROWS else frame


def folded(text: Column) -> Column:
    """Text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
