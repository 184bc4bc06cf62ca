"""Writing a corpus as token ids in document order, and reading it back.

``write_tokens`` sorts the documents by id, encodes them and stores their ids as segments
of packed blocks (see ``frames``), with an index of the documents in each segment.
``read_documents`` gives the ids of each document with its place in the whole sequence.

Spark commits the files, so a lost executor or a repeated task leaves no half-written or
doubled segment, and the folder may lie on any store that Spark can write to.

Rows with null text count as empty texts. Null ids come first. Rows with the same id are
kept, ordered by a hash of their text. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealflow.llm.frames import pack, unpack
from mealflow.llm.wordwise import encoder, slices

SEGMENTS = "part INT, earlier_ids BIGINT, doc_ids ARRAY<BIGINT>, sizes ARRAY<BIGINT>, n_ids BIGINT, packed BINARY"
DOCUMENTS = "part INT, doc_id BIGINT, place BIGINT, ids BINARY"


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int | None = 0,
    id_col: str = "doc_id", text_col: str = "text",
) -> None:
    """Encode ``docs`` in ascending order of their ids and write the segments to ``path``.

    ``end_id`` is appended to every document unless it is None.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    ).withColumn("tie", F.xxhash64("text"))
    ordered = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        end = np.zeros(0, "<u4") if end_id is None else np.array([end_id], "<u4")
        for batch in batches:
            for rows in slices(batch, "text"):
                ids, starts = encoder(tokenizer_path).encode(rows["text"])
                if len(end):
                    ids = np.insert(ids, starts[1:], end[0])
                sizes = np.diff(starts) + len(end)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part], pa.int32()), "earlier_ids": pa.array([written], pa.int64()),
                    "doc_ids": pa.array([rows["doc_id"].to_pylist()], pa.list_(pa.int64())),
                    "sizes": pa.array([sizes], pa.list_(pa.int64())),
                    "n_ids": pa.array([len(ids)], pa.int64()), "packed": pa.array([pack(ids)], pa.binary()),
                })
                written += len(ids)

    ordered.mapInArrow(encode, SEGMENTS).write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            one = {k: batch[k][row] for k in ("part", "before", "doc_ids", "sizes", "packed")}
            ids = unpack(one["packed"].as_py())
            sizes = np.asarray(one["sizes"].values)
            ends = np.cumsum(sizes)
            bounds = pa.array(np.concatenate([[0], ends]) * 4, pa.int64())
            binary = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, bounds.buffers()[1], pa.py_buffer(ids.tobytes())])
            yield pa.RecordBatch.from_pydict({
                "part": pa.array(np.full(len(sizes), one["part"].as_py(), np.int32)), "doc_id": one["doc_ids"].values,
                "place": pa.array(ends - sizes + one["before"].as_py()), "ids": binary.cast(pa.binary()),
            })


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The stored segments with ``before``, the number of ids in earlier segments.

    One total per written partition passes through Spark's driver, as ``zipWithIndex`` does.
    """
    stored = spark.read.schema(SEGMENTS).parquet(path)
    totals = sorted((r["part"], r["n"]) for r in stored.groupBy("part").agg(F.sum("n_ids").alias("n")).collect())
    ends = np.cumsum([n for _, n in totals]).tolist()
    before = spark.createDataFrame([(p, e - n) for (p, n), e in zip(totals, ends, strict=True)], "part INT, earlier BIGINT")
    return stored.join(F.broadcast(before), "part").withColumn("before", F.col("earlier") + F.col("earlier_ids"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, place (ids of all documents before it) and its ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    return read_segments(spark, path).mapInArrow(_documents, DOCUMENTS).drop("part")
