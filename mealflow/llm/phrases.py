"""Telling phrases: the word sequences of each language that occur far more often than chance.

A phrase of two or three words is cut in two; with a occurrences of the phrase, l of its
first part and r of the rest, a cut scores 1,000,000 * a * a / (l * r), rounded down, and
the lowest-scoring cut counts. A phrase goes if a longer one with at least half of its
occurrences contains it. The best ones of each language are returned.

The search grows phrases best first. A first pass counts pairs by a 64-bit code, which is
never too low, and a second one counts words and those pairs that may be frequent. Whatever a
pair grows into can't occur more often than the pair itself, nor score more than 1,000,000 times the
pair's share of its first word. So the next pass counts only the longer phrases that
start with a pair whose bound reaches a threshold, and those that could displace a pair
above it. Everything above the threshold is then final. Where that is too little to fill a
language's list, ties included, its threshold falls and another pass follows.

Pairs worth growing are sent to the tasks as bit maps of a fixed size. Two pairs may share
a bit: then more phrases are counted than needed, but none is missed, and all counts are exact.
Counts are summed up within each task before they are shuffled, so a word or phrase that a
third of all texts repeat costs no more than another.

Null texts count as empty, a null language as ``und``. Repeated rows count again. Texts of
any length are read whole. Equal scores are ordered by occurrences, then by the phrase's
bytes. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealflow.llm.tables import discard, tidy, written

PIECE_END = r"[.,;:!?\x0A-\x0D]"
UNKNOWN = "und"
#: What follows each text: a piece end, and the space before it.
LAST = pa.scalar("\n", pa.large_string()), pa.scalar(" ", pa.large_string())
#: Bytes of text that a task counts at once, unless one text is longer.
TEXT_BYTES = 4 << 20
#: Rows that a task hands to Spark at once.
ROWS = 100_000
#: One row per phrase, with its first word, middle and last; ``size`` 0 stands for all words together.
COUNTS = "lang STRING, size INT, first STRING, middle STRING, last STRING, n BIGINT"


def _numbered(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """The distinct words of ``texts`` and all words in order by number, with -1 where a piece ends."""
    text = pc.ascii_lower(texts.cast(pa.large_string()).combine_chunks())
    text = pc.replace_substring(pc.replace_substring_regex(text, PIECE_END, " \n "), "\t", " ")
    tokens = pc.list_flatten(pc.split_pattern(pc.binary_join_element_wise(text, *LAST), " "))
    coded = tokens.filter(pc.not_equal(tokens, "")).dictionary_encode()
    numbers = coded.indices.to_numpy().astype(np.int64)
    numbers[numbers == pc.index(coded.dictionary, "\n").as_py()] = -1
    return coded.dictionary, numbers


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    held, size = [], 0
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            size += batch.nbytes
        if held and (batch is None or size >= TEXT_BYTES):
            table = pa.Table.from_batches(held)
            for lang in pc.unique(table["lang"]).to_pylist():
                yield lang, *_numbered(table.filter(pc.equal(table["lang"], lang))["text"])
            held, size = [], 0


def _rows(lang: str, size: int, words: pa.Array, places: list, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counted phrases as rows; ``places`` holds the numbers of first, middle and last words, or None."""
    for at in range(0, len(counts), ROWS):
        n = len(counts[at : at + ROWS])
        columns = [pa.nulls(n, pa.string()) if p is None else words.take(pa.array(p[at : at + ROWS])).cast(pa.string()) for p in places]
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(lang, n), pa.repeat(pa.scalar(size, pa.int32()), n), *columns, pa.array(counts[at : at + ROWS], pa.int64())],
            ["lang", "size", "first", "middle", "last", "n"])


def _hashes(words: pa.Array) -> np.ndarray:
    return hash_array(words.to_numpy(zero_copy_only=False).astype(object), categorize=False)


def _codes(lang: str, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Codes of a language's pairs from the hashes of their words; two pairs may share one."""
    own = hash_array(np.array([lang], object), categorize=False)[0]
    with np.errstate(over="ignore"):
        return ((first * np.uint64(0x9E3779B97F4A7C15) + last) ^ own) * np.uint64(0xD6E8FEB86659FD93)


def _pair_maps(coded: DataFrame, flags: list[str], map_bits: int) -> np.ndarray:
    """One bit map per flag, addressed by the first ``map_bits`` bits of ``code``.

    At most one row per 64 bits reaches the driver, whatever the number of pairs.
    """
    place = F.shiftrightunsigned("code", 64 - map_bits)
    bit = F.expr("shiftleft(1L, CAST(place & 63 AS INT))")
    cells = coded.withColumn("place", place).groupBy(F.shiftright("place", 6).alias("cell")).agg(
        *[F.bit_or(F.when(F.col(f), bit).otherwise(F.lit(0).cast("long"))).alias(f) for f in flags])
    found = cells.toArrow()
    maps = np.zeros((len(flags), 1 << (map_bits - 6)), np.uint64)
    for row, flag in zip(maps, flags, strict=True):
        row[found["cell"].to_numpy()] = found[flag].to_numpy().view(np.uint64)
    return maps


def _marked(maps: np.ndarray, codes: np.ndarray) -> list[np.ndarray]:
    """Per map, whether the bit of each code is set."""
    places = codes >> np.uint64(64 - (maps.shape[1] * 64).bit_length() + 1)
    cells, shifts = (places >> np.uint64(6)).astype(np.int64), places & np.uint64(63)
    return [(own[cells] >> shifts & np.uint64(1)).astype(bool) for own in maps]


def _pair_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each code occurs."""
    for lang, words, numbers in _by_language(batches):
        hashes = _hashes(words)[numbers]
        whole = (numbers[:-1] >= 0) & (numbers[1:] >= 0)
        codes, counts = np.unique(_codes(lang, hashes[:-1], hashes[1:])[whole], return_counts=True)
        for at in range(0, len(codes), ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(codes[at : at + ROWS].view(np.int64)), pa.array(counts[at : at + ROWS])], ["code", "n"])


def _words_and_pairs(texts: DataFrame, min_count: int, map_bits: int) -> DataFrame:
    """Exact counts of all words and of the pairs that occur at least ``min_count`` times."""
    codes = texts.mapInArrow(tidy(_pair_codes), "code BIGINT, n BIGINT").groupBy("code").agg(F.sum("n").alias("n"))
    frequent = codes.where(F.col("n") >= min_count).withColumn("frequent", F.lit(True))
    maps = texts.sparkSession.sparkContext.broadcast(_pair_maps(frequent, ["frequent"], map_bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in _by_language(batches):
            used = numbers[numbers >= 0]
            yield from _rows(lang, 0, words, [None, None, None], np.array([len(used)]))
            single, counts = np.unique(used, return_counts=True)
            yield from _rows(lang, 1, words, [single, None, None], counts)
            hashes = _hashes(words)[numbers]
            found = _marked(maps.value, _codes(lang, hashes[:-1], hashes[1:]))[0] & (numbers[:-1] >= 0) & (numbers[1:] >= 0)
            pairs, counts = np.unique(numbers[:-1][found] * len(words) + numbers[1:][found], return_counts=True)
            yield from _rows(lang, 2, words, [pairs // len(words), None, pairs % len(words)], counts)

    counts = texts.mapInArrow(tidy(count), COUNTS).groupBy("lang", "size", "first", "last").agg(F.sum("n").alias("n"))
    return counts.where(f"size = 0 OR n >= {min_count}")


def _coded(pairs: DataFrame, flags: list[str]) -> DataFrame:
    """The codes of counted pairs, with their flags."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, last = _hashes(batch["first"]), _hashes(batch["last"])
            codes = np.zeros(len(batch), np.uint64)
            langs = batch["lang"].to_numpy(zero_copy_only=False)
            for lang in set(langs):
                own = langs == lang
                codes[own] = _codes(lang, first[own], last[own])
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), *[batch[f] for f in flags]], ["code", *flags])

    return pairs.select("lang", "first", "last", *flags).mapInArrow(code, ", ".join(["code BIGINT", *[f"{f} BOOLEAN" for f in flags]]))


def _longer_phrases(docs: DataFrame, pairs: DataFrame, map_bits: int) -> DataFrame:
    """Exact counts of three-word phrases that start with a ``growing`` pair or contain a ``listed`` one."""
    flags = ["frequent", "growing", "listed"]
    maps = docs.sparkSession.sparkContext.broadcast(_pair_maps(_coded(pairs, flags), flags, map_bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers in _by_language(batches):
            hashes = _hashes(words)[numbers]
            frequent, growing, listed = _marked(maps.value, _codes(lang, hashes[:-1], hashes[1:]))
            frequent &= (numbers[:-1] >= 0) & (numbers[1:] >= 0)
            at = np.flatnonzero(frequent[:-1] & frequent[1:] & (growing[:-1] | listed[1:]))
            heads, own = np.unique(numbers[at] * len(words) + numbers[at + 1], return_inverse=True)
            codes, counts = np.unique(own * len(words) + numbers[at + 2], return_counts=True)
            head = heads[codes // len(words)] if len(codes) else codes
            yield from _rows(lang, 3, words, [head // len(words), head % len(words), codes % len(words)], counts)

    return docs.mapInArrow(tidy(count), COUNTS).groupBy("lang", "first", "middle", "last").agg(F.sum("n").alias("a"))


def _score(a: str, l: str, r: str) -> Column:
    """Exact for counts of up to 15 digits."""
    exact = {c: f"CAST({c} AS DECIMAL(15, 0))" for c in (a, l, r)}
    return F.expr(f"{exact[a]} * {exact[a]} * 1000000BD DIV ({exact[l]} * {exact[r]})")


def _thresholds(pairs: DataFrame, reach: int) -> DataFrame:
    """Per language the score of its pair at rank ``reach``, or 0 if it has fewer."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"))
    ranked = pairs.select("lang", "score", F.row_number().over(best).alias("place")).where(F.col("place") <= reach)
    return ranked.groupBy("lang").agg(F.when(F.count("*") < reach, F.lit(0)).otherwise(F.min("score")).alias("threshold"))


def telling_phrases(
    docs: DataFrame, top: int = 2_000, min_count: int = 10, text_col: str = "text", lang_col: str = "lang", map_bits: int = 26,
) -> DataFrame:
    """The first ``top`` phrases of each language that occur at least ``min_count`` times.

    The maps sent to the tasks take 3 * 2 ** map_bits bits, 24 MB as a rule.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    counts = written(_words_and_pairs(texts, min_count, map_bits), "phrase-counts")
    words = counts.where("size = 1").select("lang", "first", "n")
    pairs = written(
        counts.where("size = 2").withColumnRenamed("n", "a")
        .join(words.withColumnRenamed("n", "l"), ["lang", "first"])
        .join(words.select("lang", F.col("first").alias("last"), F.col("n").alias("r")), ["lang", "last"])
        .select("lang", "first", "last", "a", "l", "r", _score("a", "l", "r").alias("score")), "phrase-pairs")

    open_pairs, reach, lists = pairs, 2 * top, []
    while True:
        level = written(
            open_pairs.join(_thresholds(open_pairs, reach), "lang").select(
                *pairs.columns, "threshold", F.lit(True).alias("frequent"), F.expr("a * 1000000BD DIV l >= threshold").alias("growing"),
                F.expr("score >= threshold").alias("listed")), "phrase-frontier")
        if level.isEmpty():
            break
        longer = written(_longer_phrases(texts, level, map_bits).where(F.col("a") >= min_count), "phrases")
        head = level.select("lang", "threshold", "first", F.col("last").alias("middle"), F.col("a").alias("head"), F.col("l").alias("head_l"))
        tail = level.select("lang", F.col("first").alias("middle"), "last", F.col("a").alias("tail"), F.col("r").alias("tail_r"))
        known = written(
            longer.join(head, ["lang", "first", "middle"]).join(tail, ["lang", "middle", "last"])
            .withColumns({"one": _score("a", "head_l", "tail"), "two": _score("a", "head", "tail_r")}), "scored-phrases")
        covering = [
            known.where(f"2 * a >= {part}").select("lang", F.col(x).alias("first"), F.col(y).alias("last"))
            for part, x, y in (("head", "first", "middle"), ("tail", "middle", "last"))]
        kept = level.where("listed").join(covering[0].union(covering[1]), ["lang", "first", "last"], "left_anti")
        own = ["lang", "threshold", "phrase", "a", "l", "r", "score"]
        found = written(
            kept.withColumn("phrase", F.concat_ws(" ", "first", "last")).select(own).unionByName(
                known.select(
                    "lang", "threshold", F.concat_ws(" ", "first", "middle", "last").alias("phrase"), "a",
                    F.expr("IF(one <= two, head_l, head)").alias("l"), F.expr("IF(one <= two, tail, tail_r)").alias("r"),
                    F.least("one", "two").alias("score"),
                ).where("score >= threshold")), "found-phrases")
        done = written(
            level.select("lang", "threshold").distinct().join(found.groupBy("lang").agg(F.count("*").alias("n")), "lang", "left")
            .where(f"threshold = 0 OR n >= {top}").select("lang"), "settled-languages")
        lists.append(found.join(done, "lang", "left_semi"))
        open_pairs = open_pairs.join(done, "lang", "left_anti")
        texts = texts.join(done, "lang", "left_anti")
        reach *= 4
        discard(level, longer, known)

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    if not lists:
        found = pairs.select("lang", F.lit("").alias("phrase"), "a", "l", "r", "score").limit(0)
    else:
        found = lists[0]
        for more in lists[1:]:
            found = found.unionByName(more)
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(counts.where("size = 0").select("lang", "n"), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
