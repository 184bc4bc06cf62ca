"""Packing documents into context windows by best fit, under conflict constraints.

Each window holds a fixed number of tokens. A document goes into the tightest open window
that has room for it and no conflict with it: no other copy from its duplicate cluster,
and at most ``per_source`` documents of its source. Windows are kept in order of the room
left and carry bitmaps of their sources and clusters; the search moves on to the next
larger room until a compatible window is found, and opens a new one if there is none.

Documents are dealt to packing groups at random, so a source or cluster with a third of
all rows spreads over all groups. A group is packed in one pass, and a task packs its groups
one after the other: it never holds more than one. Longer documents give full windows of
their own, and their rest is packed.

Null sources, clusters and ids are values like any other, except that null clusters never
conflict. Null or empty texts have length 0 and conflict with nothing: they join a window
that is there, and open one only in a group without any. An empty table gives no rows.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import groupby, islice

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
PER_SOURCE = 4
PLACES = "window BIGINT, doc_id BIGINT, piece_start BIGINT, piece_length BIGINT, room_left BIGINT"


class Packer:
    """Best fit over windows ordered by the room they have left."""

    def __init__(self, capacity: int, per_source: int):
        self.capacity, self.per_source = capacity, per_source
        self.open: list[tuple[int, int]] = []  # (room, window), ascending
        self.sources: list[int] = []
        self.clusters: list[int] = []
        self.room: list[int] = []
        self.source_bits: dict[object, int] = {}
        self.cluster_bits: dict[object, int] = {}

    def _new(self, room: int) -> int:
        self.room.append(room)
        self.sources.append(0)
        self.clusters.append(0)
        return len(self.room) - 1

    def fill(self) -> int:
        """A window taken up by one piece."""
        return self._new(0)

    def add_empty(self) -> int:
        """A window for a piece without tokens."""
        return len(self.room) - 1 if self.room else self._new(self.capacity)

    def place(self, length: int, source: object, cluster: object) -> int:
        """The window that takes a piece of ``length``."""
        shift = self.source_bits.setdefault(source, len(self.source_bits)) * self.per_source
        full = ((1 << self.per_source) - 1) << shift
        own = 0 if cluster is None else 1 << self.cluster_bits.setdefault(cluster, len(self.cluster_bits))
        at = bisect_left(self.open, (length, -1))
        while at < len(self.open):
            window = self.open[at][1]
            if self.sources[window] & full != full and not self.clusters[window] & own:
                del self.open[at]
                break
            at += 1
        else:
            window = self._new(self.capacity)
        taken = (self.sources[window] & full) >> shift
        self.sources[window] |= (taken + 1) << shift  # one more bit of the source's run
        self.clusters[window] |= own
        self.room[window] -= length
        insort(self.open, (self.room[window], window))
        return window


def pack_group(rows: list, capacity: int, per_source: int) -> pd.DataFrame:
    """The pieces of one group's ``rows`` (doc_id, length, source, cluster), longest first, in windows from 0 on."""
    packer, out = Packer(capacity, per_source), []
    for row in rows:
        whole = row.length - row.length % capacity
        out += [(packer.fill(), row.doc_id, start, capacity) for start in range(0, whole, capacity)]
        if row.length > whole:
            cluster = None if pd.isna(row.cluster) else row.cluster
            out.append((packer.place(row.length - whole, row.source, cluster), row.doc_id, whole, row.length - whole))
        elif not row.length:
            out.append((packer.add_empty(), row.doc_id, 0, 0))
    placed = pd.DataFrame(out, columns=["window", "doc_id", "piece_start", "piece_length"])
    placed["room_left"] = [packer.room[w] for w in placed["window"]]
    placed["doc_id"] = placed["doc_id"].astype("Int64")
    return placed


def _pack(capacity: int, per_source: int, most_rows: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 33
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, group in groupby(rows, key=lambda row: row.group):
            while own := list(islice(group, most_rows)):  # repeated rows can make a group larger
                placed = pack_group(own, capacity, per_source)
                placed["window"] += first
                first = int(placed["window"].max()) + 1
                yield placed

    return run


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))


def pack_windows(
    docs: DataFrame, length: Column, cluster: Column, id_col: str = "doc_id", source_col: str = "source",
    capacity: int = CAPACITY, per_source: int = PER_SOURCE, group_rows: int = 10_000,
) -> DataFrame:
    """One row per piece of a document: window, doc_id, piece_start, piece_length, room_left.

    ``length`` counts a document's tokens and ``cluster`` names its group of duplicates.
    Groups of about ``group_rows`` documents are packed together.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(length, F.lit(0)).cast("long").alias("length"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"), cluster.cast("string").alias("cluster"),
    )
    groups = max(1, -(-docs.count() // group_rows))
    tasks = min(groups, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    deal = F.xxhash64("doc_id", "length", "cluster")
    # Longest first within a group, which leaves small pieces for small rooms.
    dealt = rows.withColumn("group", F.pmod(deal, F.lit(-(-groups // tasks)))).repartition(tasks, deal)
    return dealt.sortWithinPartitions("group", F.desc("length"), "doc_id").mapInPandas(_pack(capacity, per_source, 2 * group_rows), PLACES)
