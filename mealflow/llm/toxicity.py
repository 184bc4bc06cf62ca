"""Toxicity by the nearest labelled examples, found exactly through a block-max index.

Texts are compared by the cosine of their TF-IDF vectors over terms that tell toxic from
clean examples: whole words, and their first letters so that inflected forms meet. The
examples are kept in an inverted index cut into blocks. The largest weight of a term in a
block bounds what the block can add, so blocks are searched from the highest bound on and
the search ends as soon as no other block can hold a nearer example: the neighbours found
are exactly the nearest. Their votes, weighted by nearness, are turned into probabilities
measured on the examples themselves, each judged by the others.

The examples are a bounded sample of the labelled documents (``MAX_EXAMPLES`` of each
label). Null and empty texts share no term with any example and get the score of such
texts. Repeated rows are scored apart.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealflow.llm.tables import tidy

MAX_EXAMPLES = 2_000
MAX_TERMS = 4_000
NEIGHBOURS = 9
BLOCK = 64
#: Least chi-square statistic of a term that counts, and least number of its examples.
ASSOCIATION, LEAST_EXAMPLES = 30.0, 5
#: Numbers of first letters that count as terms, for words longer than that.
STEMS = (4, 5)
WORD = re.compile(r"[^\W\d_]+")
SCORES = "doc_id BIGINT, score DOUBLE, evidence ARRAY<STRUCT<doc_id: BIGINT, toxic: INT, cosine: DOUBLE>>"


def _terms(word: str) -> list[str]:
    return [word, *[word[:n] + "*" for n in STEMS if len(word) > n]]


class NearestExamples:
    """An index of labelled texts and the calibrated votes of the nearest ones."""

    def __init__(self, ids: list[int], texts: list[str], labels: list[int], toxic_share: float):
        toxic = np.array(labels, bool)
        words = [Counter(WORD.findall(t.lower())) for t in texts]
        self.vocabulary = self._choose_terms(words, toxic)
        self.by_word: dict[str, list[int]] = {}
        vectors = [self._counts(w) for w in words]
        found = Counter(t for v in vectors for t in v)
        self.idf = np.array([np.log((1 + len(texts)) / (1 + found[t])) + 1 for t in range(len(self.vocabulary))])
        vectors = [self._weights(v) for v in vectors]
        # Examples with the same leading term lie together, which keeps the bounds low.
        order = sorted((i for i, v in enumerate(vectors) if v), key=lambda i: (max(vectors[i], key=vectors[i].get), i))
        self.ids = [ids[i] for i in order]
        self.toxic = toxic[order].astype(int)
        self._index([vectors[i] for i in order])
        # Toxic and clean examples are weighted to their shares in all labelled documents.
        weight = np.where(toxic, toxic_share / max(1, toxic.sum()), (1 - toxic_share) / max(1, (~toxic).sum()))
        place = {i: n for n, i in enumerate(order)}
        votes = np.array([self._vote(self.nearest(v, place.get(i, -1)))[0] for i, v in enumerate(vectors)])
        self._calibrate(votes, toxic, weight)

    @staticmethod
    def _choose_terms(words: list[Counter], toxic: np.ndarray) -> dict[str, int]:
        holders: dict[str, list[int]] = {}
        for own, label in zip(words, toxic.tolist(), strict=True):
            for term in {t for w in own for t in _terms(w)}:
                holders.setdefault(term, [0, 0])[label] += 1
        names = [t for t, n in holders.items() if sum(n) >= LEAST_EXAMPLES]
        if not names:
            return {}
        a = np.array([holders[t] for t in names], float)
        total, n = np.array([(~toxic).sum(), toxic.sum()], float), len(words)
        has = a.sum(axis=1)
        cross = a[:, 1] * (total[0] - a[:, 0]) - a[:, 0] * (total[1] - a[:, 1])
        chi = n * cross**2 / np.maximum(total.prod() * has * (n - has), 1)
        best = sorted(np.flatnonzero(chi >= ASSOCIATION).tolist(), key=lambda i: (-chi[i], names[i]))[:MAX_TERMS]
        return {names[i]: k for k, i in enumerate(best)}

    def _counts(self, words: Counter) -> Counter:
        counts: Counter = Counter()
        for word, n in words.items():
            for stem in _terms(word):
                if (term := self.vocabulary.get(stem)) is not None:
                    counts[term] += n
        return counts

    def _weights(self, counts: Counter) -> dict[int, float]:
        raw = {t: (1 + np.log(n)) * self.idf[t] for t, n in counts.items()}
        size = np.sqrt(sum(w * w for w in raw.values()))
        return {t: w / size for t, w in raw.items()}

    def _index(self, vectors: list[dict[int, float]]) -> None:
        """Postings by term and block, and the largest weight of each."""
        self.blocks = -(-len(vectors) // BLOCK)
        postings: dict[int, dict[int, list[tuple[int, float]]]] = {}
        for i, vector in enumerate(vectors):
            for term, weight in vector.items():
                postings.setdefault(term, {}).setdefault(i // BLOCK, []).append((i % BLOCK, weight))
        self.postings = {
            t: {b: (np.array([i for i, _ in p]), np.array([w for _, w in p])) for b, p in own.items()} for t, own in postings.items()
        }
        self.bounds = {
            t: (np.array(list(own)), np.array([w.max() for _, w in own.values()])) for t, own in self.postings.items()
        }

    def nearest(self, vector: dict[int, float], without: int = -1) -> list[tuple[float, int]]:
        """(cosine, example) of the nearest examples that share a term, nearest first."""
        bound = np.zeros(self.blocks)
        for term, weight in vector.items():
            if term in self.bounds:
                blocks, most = self.bounds[term]
                bound[blocks] += weight * most
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bound, kind="stable").tolist():
            if bound[block] <= 0 or len(best) == NEIGHBOURS and bound[block] < best[-1][0] - 1e-9:
                break
            scores = np.zeros(BLOCK)
            for term, weight in vector.items():
                if (own := self.postings.get(term, {}).get(block)) is not None:
                    scores[own[0]] += weight * own[1]
            rows = np.flatnonzero(scores)
            best += [(s, block * BLOCK + i) for s, i in zip(scores[rows].tolist(), rows.tolist(), strict=True) if block * BLOCK + i != without]
            best = sorted(best, key=lambda x: (-x[0], x[1]))[:NEIGHBOURS]
        return best

    def _vote(self, near: list[tuple[float, int]]) -> tuple[float, float]:
        """The toxic share of the votes, by squared cosine; -1 without neighbours."""
        total = sum(s * s for s, _ in near)
        return (sum(s * s * self.toxic[i] for s, i in near) / total, total) if total else (-1.0, 0.0)

    def _calibrate(self, votes: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> None:
        """Rising steps of the share of toxic documents by vote."""
        steps: list[list[float]] = []
        for vote in np.unique(votes).tolist():
            own = votes == vote
            steps.append([vote, float(weight[own & toxic].sum()), float(weight[own].sum())])
            while len(steps) > 1 and steps[-2][1] * steps[-1][2] >= steps[-1][1] * steps[-2][2]:
                _, hits, mass = steps.pop()
                steps[-1][1] += hits
                steps[-1][2] += mass
        self.edges = np.array([s[0] for s in steps])
        self.chances = np.array([s[1] / s[2] for s in steps])

    def score(self, text: str) -> tuple[float, list[tuple[float, int]]]:
        counts: Counter = Counter()
        for word, n in Counter(WORD.findall(text.lower())).items():
            if (known := self.by_word.get(word)) is None:
                known = [t for stem in _terms(word) if (t := self.vocabulary.get(stem)) is not None]
                if len(self.by_word) < 200_000:
                    self.by_word[word] = known
            for term in known:
                counts[term] += n
        near = self.nearest(self._weights(counts)) if counts else []
        if not len(self.edges):
            return 0.0, near
        step = max(0, int(np.searchsorted(self.edges, self._vote(near)[0], side="right")) - 1)
        return float(self.chances[step]), near


def fit_examples(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", id_col: str = "doc_id", text_col: str = "text") -> NearestExamples:
    """Index at most ``MAX_EXAMPLES`` labelled documents of either label, chosen by a hash of their id."""
    marked = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("example")).agg(F.max(label_col).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    parts = [marked.where(F.col("label") == y).orderBy(F.xxhash64("example"), "example").limit(MAX_EXAMPLES) for y in (0, 1)]
    chosen = F.broadcast(parts[0].unionAll(parts[1]))
    texts = docs.select(F.col(id_col).alias("example"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = sorted(texts.join(chosen, "example").groupBy("example").agg(F.min("text").alias("text"), F.first("label").alias("label")).collect())
    return NearestExamples([r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows], counts.get(1, 0) / max(1, sum(counts.values())))


def score_toxicity(docs: DataFrame, examples: NearestExamples, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, score (probability of being toxic) and the examples behind it."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.int32()), ("cosine", pa.float64())]))
        for batch in batches:
            found = [examples.score(text) for text in batch["text"].to_pylist()]
            near = [[{"doc_id": examples.ids[i], "toxic": int(examples.toxic[i]), "cosine": s} for s, i in n] for _, n in found]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([s for s, _ in found], pa.float64()), pa.array(near, kind)], ["doc_id", "score", "evidence"])

    return texts.mapInArrow(tidy(run), SCORES)


def where_not_toxic(docs: DataFrame, examples: NearestExamples, limit: float, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose texts score below ``limit``."""

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([examples.score(text)[0] for text in texts], dtype="float64")

    score = F.pandas_udf(tidy(scores), "double")

    return docs.where(score(F.coalesce(F.col(text_col), F.lit(""))) < limit)
