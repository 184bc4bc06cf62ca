"""Removing lines that repeat across or within documents.

Every line is normalised (lower case, single spaces) and hashed. Lines are grouped by
digest over the whole corpus; the occurrence ranked first by document id and offset stays,
every other one is reported with its offsets in the original text.

Lines of few words also repeat by chance. They are reported where the documents that repeat
them hold ``min_words`` words of them together, so the shorter a line, the more documents
it takes, or where they are part of a repeated passage. Passages are runs of lines, blank
ones left out, that reach ``min_words`` words: from each short line the shortest run that
begins and the shortest that ends with it. These cover every longer passage completely.

A line held by a third of all documents is counted before it is shuffled, and the join
that finds its later occurrences can be split, as its small side is a written table.

Null and empty texts have no lines. Null ids rank first. Repeated rows with one id count
as one document, whose line offsets coincide: the line stays there in each of them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealflow.llm.tables import written

#: Words of a line or passage that are no chance match when they repeat.
MIN_WORDS = 10
#: ``short`` is null for a line; for a passage it holds the starts of its short lines.
LINES = "doc_id BIGINT, start BIGINT, stop BIGINT, digest BINARY, n_words INT, short ARRAY<BIGINT>"


def _digest(text: str) -> bytes:
    return hashlib.blake2b(text.encode(), digest_size=16).digest()


def _units(text: str, min_words: int) -> Iterator[tuple]:
    """Start, stop, digest, number of words and short lines of all lines and passages."""
    lines, before, at = [], [0], 0
    for line in text.split("\n"):
        words = line.lower().split()
        if words:
            lines.append((at, at + len(line), " ".join(words), len(words)))
            before.append(before[-1] + len(words))
            yield at, at + len(line), _digest(lines[-1][2]), len(words), None
        at += len(line) + 1
    runs = set()
    for i, line in enumerate(lines):
        if line[3] < min_words:
            runs.add((i, bisect_left(before, before[i] + min_words)))
            runs.add((bisect_right(before, before[i + 1] - min_words) - 1, i + 1))
    for a, b in runs:
        if a >= 0 and b <= len(lines):
            run = lines[a:b]
            yield run[0][0], run[-1][1], _digest("\n".join(x[2] for x in run)), before[b] - before[a], [x[0] for x in run if x[3] < min_words]


def _lines(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(row, *unit) for row, text in enumerate(batch["text"].to_pylist()) for unit in _units(text, min_words)]
            rows, starts, stops, digests, sizes, short = zip(*found, strict=True) if found else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(np.array(rows, np.int64))), pa.array(starts, pa.int64()), pa.array(stops, pa.int64()),
                 pa.array(digests, pa.binary()), pa.array(sizes, pa.int32()), pa.array(short, pa.list_(pa.int64()))],
                ["doc_id", "start", "stop", "digest", "n_words", "short"])

    return run


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """One row per line to remove: doc_id, start, stop (code points), and where it stays.

    ``first_doc_id`` and ``first_start`` name the occurrence that stays, ``n_occurrences``
    counts all of them.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("text IS NOT NULL")
    lines = written(texts.mapInArrow(_lines(min_words), LINES), "lines")
    by_doc = lines.groupBy("digest", "n_words", "doc_id").agg(F.min("start").alias("start"), F.count("*").alias("n"))
    firsts = written(
        by_doc.groupBy("digest", "n_words").agg(
            F.min(F.struct("doc_id", "start")).alias("first"), F.sum("n").alias("n_occurrences"), F.count("*").alias("n_docs"))
        .where("n_occurrences > 1")
        .select("digest", "first", "n_occurrences", F.expr(f"n_words >= {min_words} OR n_words * (n_docs - 1) >= {min_words}").alias("telling")),
        "repeated-lines",
    )
    later = written(lines.join(firsts, "digest").where(~F.struct("doc_id", "start").eqNullSafe(F.col("first"))), "later-lines")
    inside = later.where("short IS NOT NULL").select(F.col("doc_id").alias("in_doc"), F.explode("short").alias("at")).distinct()
    single = later.where("short IS NULL")
    in_passage = single.where("NOT telling").join(inside, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("start") == F.col("at")), "left_semi")
    return single.where("telling").unionByName(in_passage).select(
        "doc_id", "start", "stop", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"), "n_occurrences"
    )


def _without(cuts: list, text: str | None) -> str | None:
    if text is None:
        return None
    out, at = [], 0
    for start, stop in sorted(cuts):
        out.append(text[at:start])
        at = max(at, min(stop + 1, len(text)))  # the line break or space after it goes, too
    return "".join([*out, text[at:]])


def remove_lines(docs: DataFrame, repeats: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the reported lines taken out of their texts; all rows and columns stay."""
    cuts = repeats.groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_set(F.struct("start", "stop")).alias("cuts"))

    @F.pandas_udf("string")
    def clean(texts, spans):
        return texts.combine(spans, lambda text, cut: _without([(c["start"], c["stop"]) for c in cut], text))

    spans = F.col("cuts")
    joined = docs.join(cuts, F.col(id_col).eqNullSafe(F.col("cut_id")), "left")
    cleaned = F.when(spans.isNull(), F.col(text_col)).otherwise(clean(F.col(text_col), F.coalesce(spans, F.array())))
    return joined.select(*[cleaned.alias(c) if c == text_col else docs[c] for c in docs.columns])
