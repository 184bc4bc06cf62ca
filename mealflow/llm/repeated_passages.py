"""Removing passages that repeat across or within documents, wherever in a line they begin.

The units are runs of whole sentences: from each sentence the shortest run that reaches
``min_words`` words. Together they cover every longer passage, up to a sentence that it
shares only in part. Runs are normalised (lower case, single spaces) and hashed, and their
digests are grouped over the whole corpus. The occurrence ranked first by document id and
place stays, every other one is reported with its offsets in the original text. Whether a
passage is found does not depend on how many documents there are or hold it.

A sentence ends at ``.``, ``!``, ``?`` or a line break. A text without any is one sentence,
however long. Runs are counted per document and task before they are shuffled, and the join
that finds later occurrences can split a run that a third of all documents hold.

Null and empty texts have no passages. Null ids rank first. Repeated rows with one id count
as one document, whose passages stay. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealflow.llm.tables import tidy, written

MIN_WORDS = 20
_SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
RUNS = "doc_id BIGINT, start BIGINT, stop BIGINT, digest BINARY"


def sentence_runs(text: str, min_words: int = MIN_WORDS) -> Iterator[tuple[int, int, bytes]]:
    """Start, stop and digest of the shortest long-enough run from each sentence."""
    sentences, ends = [], [0]
    for found in _SENTENCE.finditer(text):
        words = found[0].lower().split()
        if words:
            start = found.end() - len(found[0].lstrip())
            sentences.append((start, start + len(found[0].strip()), " ".join(words)))
            ends.append(ends[-1] + len(words))
    for i, (start, _, _) in enumerate(sentences):
        last = bisect_left(ends, ends[i] + min_words)
        if last == len(ends):
            break
        run = " ".join(s[2] for s in sentences[i:last])
        yield start, sentences[last - 1][1], hashlib.blake2b(run.encode(), digest_size=16).digest()


def _runs(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *unit) for row, text in enumerate(batch["text"].to_pylist()) for unit in sentence_runs(text, min_words)]
            rows, starts, stops, digests = zip(*found, strict=True) if found else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(np.array(rows, np.int64))), pa.array(starts, pa.int64()), pa.array(stops, pa.int64()), pa.array(digests, pa.binary())],
                ["doc_id", "start", "stop", "digest"])

    return run


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row per run to remove: doc_id, start, stop (code points), and where it stays.

    ``first_doc_id`` and ``first_start`` name the occurrence that stays, ``n_occurrences``
    counts all of them. Runs of a passage overlap; :func:`mealflow.llm.repeated_lines.remove_lines`
    takes them out together.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    runs = written(texts.mapInArrow(tidy(_runs(min_words)), RUNS), "sentence-runs")
    firsts = written(
        runs.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n_occurrences")).where("n_occurrences > 1"),
        "repeated-runs")
    return runs.join(firsts, "digest").where(~F.struct("doc_id", "start").eqNullSafe(F.col("first"))).select(
        "doc_id", "start", "stop", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"), "n_occurrences")
