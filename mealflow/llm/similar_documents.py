"""Documents that share most of their word shingles, by prefix filters under several orders.

A document is the set of its distinct runs of five words. Two documents link when their
Jaccard similarity reaches a threshold. Put the shingles of all documents in any one order:
two that link must then share a shingle among the first few of each (the prefix). This
holds for every order at once, so a pair must pass under each of ``ORDERS`` orders before
its sets are compared. All orders put shingles that many documents have last.

The result is the groups of linked documents, so links within a group need not all be
looked up. This keeps large groups cheap without losing any group:

1. documents with equal sets are one, represented by the smallest id;
2. each representative is compared with one likely centre among those that share its
   prefix, the one with most copies;
3. what is not in one group yet, but shares enough prefix shingles for a link to be
   possible, is compared in full.

Step 3 leaves out only pairs that are already connected. No group is gathered in a task.

Null and empty texts have no shingles and link with nothing. Fewer than five words count as
one shingle. Null ids link with nothing; rows with one id and different texts are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealflow.llm.components import components
from mealflow.llm.tables import discard, narrow_side, tidy, written
from mealflow.llm.wordwise import slices

WORDS = 5
PERCENT = 75
ORDERS = 3
#: Shingles known to be frequent, at most; the choice affects speed only.
FREQUENT = 200_000
#: Bytes of text hashed at once; each takes about 40 bytes of memory meanwhile.
SLICE_BYTES = 3 << 20
#: Documents in a block when pairs are compared.
BLOCK_DOCS = 1_000
#: Shingles of one partition that are counted together.
COUNTED = 4_000_000
SETS = "doc_id BIGINT, n BIGINT, digest BIGINT, digest2 BIGINT, row BIGINT"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LETTERS[65:91] = _LETTERS[97:123]  # A-Z as a-z
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def shingles(texts: pa.Array, words: int = WORDS) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, ascending."""
    bounds = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds -= bounds[0]
    inside = ~_SPACE[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    edges = bounds[:-1][bounds[:-1] < bounds[1:]]
    starts[edges] = inside[edges]  # a word never runs over the end of a text
    first = np.flatnonzero(starts)
    if not len(first):
        return [np.zeros(0, np.uint64)] * len(texts)
    place = np.arange(len(data)) - np.repeat(np.append(0, first), np.diff(np.concatenate([[0], first, [len(data)]])))
    powers = np.cumprod(np.full(int(place.max()) + 1, _MIX))
    values = _LETTERS[data] * powers[place]
    values[~inside] = 0
    word = _mixed(np.add.reduceat(values, first))
    rows = np.searchsorted(first, bounds)
    runs = np.zeros(max(0, len(word) - words + 1), np.uint64)
    for i in range(words):
        runs = runs * _MIX + word[i : i + len(runs)]
    runs = _mixed(runs)
    out = []
    for a, b in zip(rows.tolist(), rows[1:].tolist(), strict=False):
        if b - a >= words:
            out.append(np.unique(runs[a : b - words + 1]))
        elif b > a:
            whole = np.full(1, b - a, np.uint64)
            for i in range(a, b):
                whole = whole * _MIX + word[i : i + 1]
            out.append(_mixed(whole))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def prefix_length(n: int, percent: int = PERCENT) -> int:
    """Shingles that must hold a shared one if a set of ``n`` links with any other."""
    return n - -(-percent * n // 100) + 1


@dataclass
class Frequencies:
    """Frequent shingles, ascending, and the power of two that their counts reach."""

    tokens: np.ndarray
    classes: np.ndarray

    def ranks(self, tokens: np.ndarray, order: int) -> np.ndarray:
        """Places of shingles in a global order: rare ones first, and within a class as a hash falls."""
        rank = _mixed(tokens * np.uint64(2 * order + 3) + np.uint64(order)) >> np.uint64(6)
        if len(self.tokens):
            at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
            rank |= np.where(self.tokens[at] == tokens, self.classes[at], np.uint64(0)) << np.uint64(58)
        return rank

    def prefix(self, tokens: np.ndarray, order: int, percent: int) -> np.ndarray:
        count = prefix_length(len(tokens), percent)
        if count >= len(tokens):
            return tokens
        return np.sort(tokens[np.argpartition(self.ranks(tokens, order), count - 1)[:count]])


def _shared(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many values of an ascending array each of the others has."""
    found = np.concatenate(others)
    hits = one[np.minimum(np.searchsorted(one, found), len(one) - 1)] == found
    return np.add.reduceat(hits, np.cumsum([0, *map(len, others[:-1])]), dtype=np.int64)


def _sets(words: int):
    """Size and digest of each set, and after them the shingles often met in the partition."""

    names = ["doc_id", "n", "digest", "digest2", "row"]

    def often(found: list[np.ndarray]) -> pa.RecordBatch:
        tokens, counts = np.unique(np.concatenate(found), return_counts=True)
        kept = counts > 2
        none = pa.nulls(int(kept.sum()), pa.int64())
        return pa.RecordBatch.from_arrays(
            [none, pa.array(counts[kept].astype(np.int64)), pa.array(tokens[kept].view(np.int64)), none, pa.array(np.ones(len(none), np.int64))], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: list[np.ndarray] = []
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                found = shingles(rows["text"], words)
                digests = np.array([[_mixed(s).sum(), _mixed(s ^ _MIX).sum()] for s in found], np.uint64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array([len(s) for s in found], pa.int64()), pa.array(digests[:, 0].view(np.int64)),
                     pa.array(digests[:, 1].view(np.int64)), pa.nulls(len(found), pa.int64())], names)
                recent += found
                if sum(map(len, recent)) > COUNTED:
                    yield often(recent)
                    recent = []
        if recent:
            yield often(recent)

    return run


def _prefixes(frequent: Frequencies, words: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                found = [frequent.prefix(s, 0, percent) for s in shingles(rows["text"], words)]
                row = pa.array(np.repeat(np.arange(len(found)), [len(s) for s in found]))
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].take(row), pa.array(np.concatenate(found).view(np.int64))], ["rep", "token"])

    return run


def _compared(frequent: Frequencies, percent: int):
    """Pairs that link: every order's prefixes must meet before whole sets are compared."""

    def run(pairs: pa.Table, sets: pa.Table) -> pa.Table:
        known = {}
        for rep, coded in zip(sets["rep"].to_pylist(), sets["tokens"].to_pylist(), strict=True):
            tokens = np.frombuffer(coded, np.uint64)
            known[rep] = [*(frequent.prefix(tokens, order, percent) for order in range(1, ORDERS)), tokens]
        pairs = pairs.select(["a", "b"]).sort_by("a")
        a, b = pairs["a"].to_numpy(), pairs["b"].to_numpy()
        cuts = np.flatnonzero(np.diff(a, prepend=-1, append=-1) != 0).tolist() if len(a) else []
        keep = np.zeros(len(a), bool)
        for start, stop in zip(cuts, cuts[1:], strict=False):
            own, rows = known[a[start]], np.arange(start, stop)
            for order in range(ORDERS):
                if len(rows):
                    others = [known[i][order] for i in b[rows].tolist()]
                    shared = _shared(own[order], others)
                    if order < ORDERS - 1:
                        rows = rows[shared > 0]
            if len(rows):
                union = len(own[-1]) + np.array([len(x) for x in others]) - shared
                keep[rows[100 * shared >= percent * union]] = True
        return pairs.filter(pa.array(keep))

    return run


def _token_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays(
                    [rows["rep"], pa.array([s.tobytes() for s in shingles(rows["text"], words)], pa.binary())], ["rep", "tokens"])

    return run


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT,
) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id of its group."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    seen = written(texts.mapInArrow(tidy(_sets(words)), SETS), "shingle-sets")
    sets = seen.where("row IS NULL")
    counted = seen.where("row IS NOT NULL").groupBy("digest").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "digest").limit(FREQUENT).toPandas()
    order = np.argsort(tokens := top["digest"].to_numpy(np.int64).view(np.uint64))
    frequent = Frequencies(tokens[order], np.minimum(np.log2(top["n"].to_numpy(float)), 62).astype(np.uint64)[order])

    same = ["n", "digest", "digest2"]
    reps = written(
        sets.where("n > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies")), "representatives")
    # Copies are left out by their ids, so that texts are not moved.
    extra = sets.where("n > 0").join(reps.select("rep"), F.col("doc_id") == F.col("rep"), "left_anti").select(F.col("doc_id").alias("extra")).distinct()
    chosen = texts.where("doc_id IS NOT NULL").join(narrow_side(written(extra, "copies")), F.col("doc_id") == F.col("extra"), "left_anti")
    index = written(chosen.mapInArrow(tidy(_prefixes(frequent, words, percent)), "rep BIGINT, token BIGINT"), "prefixes")
    # A shingle in one prefix only leads nowhere.
    shared = written(index.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1").select("token"), "shared-prefixes")
    about = narrow_side(reps.groupBy("rep").agg(F.max("n").alias("n"), F.max("copies").alias("copies")))
    prefixes, index = index, written(index.join(shared, "token").join(about, "rep"), "shared-index")
    discard(prefixes)
    # The others name the holder with most copies, their likeliest centre.
    centres = written(index.groupBy("token").agg(F.max(F.struct("copies", (-F.col("rep")).alias("rep"), "n")).alias("centre")), "centres")

    def fits(x, y):
        return 100 * F.least(x, y) >= percent * F.greatest(x, y)

    def enough(shared, x, y):
        """Whether two prefixes share as many shingles as a link needs; what lies behind them can't add more."""
        need = F.ceil(percent * (x + y) / (100 + percent)) - F.ceil(percent * F.greatest(x, y) / 100) + 1
        return shared >= need

    near = F.col("centre.n")
    tried = index.join(centres, "token").where(fits(F.col("n"), near) & (F.col("rep") != -F.col("centre.rep"))).groupBy(
        "rep", "n", "centre").agg(F.count("*").alias("met"))
    # Some shared shingles may name another centre, so half of what a link needs will do here.
    tried = tried.where(enough(2 * F.col("met"), F.col("n"), near)).groupBy("rep").agg(F.max("centre").alias("centre"))
    pairs = written(tried.select(F.col("rep").alias("a"), (-F.col("centre.rep")).alias("b")), "pairs")
    first = _linked(texts, pairs, frequent, words, percent, stars=True)

    # Where all holders of a shingle are in one group, nothing is left to compare.
    groups = components(first)
    index = written(index.join(groups, F.col("rep") == F.col("node"), "left").select(
        "token", "rep", "n", F.coalesce("component", "rep").alias("part")), "grouped-index")
    main = (
        index.groupBy("token", "part").agg(F.count("*").alias("held")).groupBy("token")
        .agg(F.max(F.struct("held", "part")).alias("main"), F.count("*").alias("parts"), F.sum("held").alias("holders")).where("parts > 1"))
    main = written(main.select("token", "holders", F.col("main.part").alias("main")), "split-prefixes")
    rest = written(index.join(main, "token"), "split-index")
    # With a document's shingles in one more order, by holders, those from the first that a pair
    # shares on must be enough for a link; so most pairs never meet at a frequent shingle.
    onwards = Window.partitionBy("rep").orderBy(F.desc("holders"), "token")
    rest = written(rest.withColumn("onwards", F.row_number().over(onwards)), "ordered-index")
    others = rest.where("part != main").select(
        "token", F.col("rep").alias("x"), F.col("n").alias("n_x"), F.col("part").alias("part_x"), F.col("onwards").alias("onwards_x"))
    left = others.join(rest, "token").where(
        (F.col("part") != F.col("part_x")) & fits(F.col("n"), F.col("n_x")) & ((F.col("part") == F.col("main")) | (F.col("x") > F.col("rep")))
        & enough(F.least("onwards", "onwards_x"), F.greatest("n", "n_x"), F.least("n", "n_x")))
    met = left.select(F.greatest("x", "rep").alias("a"), F.least("x", "rep").alias("b")).distinct()
    more = written(met.join(pairs.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), ["a", "b"], "left_anti"), "pairs")
    groups = written(components(first.unionAll(_linked(texts, more, frequent, words, percent))), "groups")

    by_set = written(reps.join(groups, F.col("rep") == F.col("node"), "left").select(*same, F.coalesce("component", "rep").alias("component_id")), "set-groups")
    return sets.join(by_set, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component_id", "doc_id")).alias("component_id"))


def _linked(texts: DataFrame, pairs: DataFrame, frequent: Frequencies, words: int, percent: int, stars: bool = False) -> DataFrame:
    """Those of the pairs (a, b) that link; with ``stars``, every ``a`` is in one pair."""
    wanted = narrow_side(written(pairs.select(F.explode(F.array("a", "b")).alias("rep")).distinct(), "paired"))
    found = written(texts.join(wanted, F.col("doc_id") == F.col("rep")).select("rep", "text").mapInArrow(
        tidy(_token_sets(words)), "rep BIGINT, tokens BINARY"), "token-sets")
    if stars:
        # Pairs meet by their ``b``, so most sets move once; a ``b`` of many pairs has several squares.
        held = narrow_side(written(pairs.groupBy(F.col("b").alias("hub")).agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("parts")).where("parts > 1"), "hubs"))
        pairs = pairs.join(held, F.col("b") == F.col("hub"), "left")
        square = F.struct("b", F.pmod(F.xxhash64("a"), F.coalesce("parts", F.lit(1))))
    else:
        # Pairs meet in squares of two blocks of documents, so a set in many pairs moves once per square.
        blocks = max(1, -(-found.count() // BLOCK_DOCS))
        square = F.struct(*[F.pmod(F.xxhash64(side), F.lit(blocks)) for side in ("a", "b")])
    squares = written(pairs.select("a", "b", F.xxhash64(square).alias("square")), "squares")
    members = squares.select(F.col("square").alias("own"), F.explode(F.array("a", "b")).alias("rep")).distinct().join(found, "rep")
    linked = squares.groupBy("square").cogroup(members.groupBy("own")).applyInArrow(_compared(frequent, percent), "a BIGINT, b BIGINT")
    links = written(linked, "links")
    discard(found, squares)
    return links
