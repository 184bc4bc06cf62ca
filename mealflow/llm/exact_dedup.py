"""Exact duplicates by an exchange of compressed fingerprints.

Texts are equal when they agree after folding each run of ASCII white space to one space.
The text itself is shuffled only where a copy is likely:

1. every partition sends the fingerprints of its texts, distinct, sorted and Golomb-coded,
   to the owners of their ranges;
2. an owner answers each partition with a bitmap of the fingerprints that others sent too;
3. texts with such a fingerprint, or one that repeats within its partition, are grouped by
   their full folded text, which settles each group byte for byte.

A text with any number of copies adds one fingerprint per partition, and grouping counts
copies before it shuffles, so a group may hold any share of all rows.

Null texts count as empty, and all empty texts are copies of each other. Null ids rank
after all others. Of repeated rows (same id, same text) exactly one can stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealflow.llm import golomb
from mealflow.llm.tables import folded, narrow_side, saved

#: Bits of a fingerprint that are exchanged; more cost space, fewer bring more suspects.
BITS = 48


def _send(owners: int):
    """Per partition: what it sends to each owner."""
    share = -(-(1 << BITS) // owners)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, prints = -1, np.zeros(0, np.uint64)
        for batch in batches:
            if len(batch):
                block = int(batch["block"].iloc[0])
                prints = np.union1d(prints, batch["print"].to_numpy(np.uint64))
        if len(prints):
            owner = (prints // np.uint64(share)).astype(np.int64)
            cuts = np.flatnonzero(np.diff(owner, prepend=-1, append=owners))
            yield pd.DataFrame({
                "owner": owner[cuts[:-1]].astype(np.int32), "block": np.int32(block),
                "coded": [golomb.encode(prints[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)],
            })

    return run


def _answer(sent: pd.DataFrame) -> pd.DataFrame:
    """Per owner: for each partition, which of its fingerprints another one sent too."""
    lists = [golomb.decode(x) for x in sent["coded"]]
    values, counts = np.unique(np.concatenate(lists), return_counts=True)
    twice = values[counts > 1]
    return pd.DataFrame({
        "owner": sent["owner"], "block": sent["block"],
        "bitmap": [np.packbits(np.isin(x, twice, assume_unique=True)).tobytes() for x in lists],
    })


def _suspects(prints: pd.DataFrame, bitmaps: pd.DataFrame) -> pd.DataFrame:
    """Per partition: its fingerprints that repeat, within it or elsewhere."""
    values, counts = np.unique(prints["print"].to_numpy(np.uint64), return_counts=True)
    repeats = counts > 1
    if len(bitmaps):
        bitmaps = bitmaps.sort_values("owner")
        at = 0
        owner_sizes = np.diff(np.searchsorted(values, np.append(bitmaps["first"].to_numpy(np.uint64), np.uint64(1 << BITS))))
        for size, bitmap in zip(owner_sizes.tolist(), bitmaps["bitmap"], strict=True):
            repeats[at : at + size] |= np.unpackbits(np.frombuffer(bitmap, np.uint8), count=size).astype(bool)
            at += size
    return pd.DataFrame({"suspect": values[repeats].astype(np.int64)})


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One saved row per document: doc_id, text_sha256, print, and the row's block and number."""
    text = folded(F.col(text_col))
    return saved(docs.select(
        F.col(id_col).alias("doc_id"), F.sha2(text, 256).alias("text_sha256"),
        _fingerprint(text).alias("print"),
        F.spark_partition_id().alias("block"), F.monotonically_increasing_id().alias("row"),
    ))


def _fingerprint(text):
    return F.shiftrightunsigned(F.xxhash64(text), 64 - BITS)


def suspect_prints(prints: DataFrame) -> DataFrame:
    """The fingerprints held by more than one row, found through the exchange."""
    owners = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = -(-(1 << BITS) // owners)
    sent = prints.select("block", "print").mapInPandas(_send(owners), "owner INT, block INT, coded BINARY")
    bitmaps = (
        sent.groupBy("owner").applyInPandas(_answer, "owner INT, block INT, bitmap BINARY")
        .withColumn("first", F.col("owner").cast("long") * share)
    )
    return (
        prints.select("block", "print").groupBy("block").cogroup(bitmaps.groupBy("block"))
        .applyInPandas(_suspects, "suspect BIGINT").distinct()
    )


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    ``keep_id`` is the smallest id among equal texts, ``kept`` marks the row that stays.
    """
    prints = fingerprints(docs, id_col, text_col)
    suspects = narrow_side(saved(suspect_prints(prints)))
    text = folded(F.col(text_col))
    groups = (
        docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), _fingerprint(text).alias("print"))
        .join(suspects, F.col("print") == F.col("suspect"), "left_semi")
        .groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    # Only repeated rows need more than their id to tell which one stays.
    again = (
        prints.groupBy("doc_id", "text_sha256").agg(F.min("row").alias("first_row"), F.count("*").alias("n"))
        .where("n > 1").select(F.col("doc_id").alias("again_id"), F.col("text_sha256").alias("again_sha"), "first_row")
    )
    found = prints.join(groups, "text_sha256", "left").join(
        again, F.col("doc_id").eqNullSafe(F.col("again_id")) & (F.col("text_sha256") == F.col("again_sha")), "left"
    )
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("doc_id").eqNullSafe(keep) & F.coalesce(F.col("row") == F.col("first_row"), F.lit(True))).alias("kept"),
        "text_sha256",
    )
