"""Personal data in documents: fixed patterns, extended by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers. A document
often repeats such a value in a form that no pattern accepts: a card with a mistyped
digit, a number without its country code. ``PrivacyModel`` judges every number group and
every token with an ``@`` of a document together: each has potentials from its own form
and the word before it, neighbours share potentials, and so do distant mentions that are
equal or similar. Loopy belief propagation passes messages along these links, which makes
the labels of similar mentions agree. What it labels with confidence is added to the
spans of the patterns, which always stay.

The field's weights are learned from the patterns' own findings in a bounded number of
documents, chosen by a hash, so that every part of a table is represented. Null texts count as empty and have no spans; repeated rows are judged apart.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealflow.llm.tables import tidy

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# The same findings in one pass over a text of any length: a number is tried from its first
# digit only, and an address from its ``@``, as every other start would end in the same place.
_FIND = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(PATTERNS["phone"]),
}
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_NUMBER = re.compile(r"\+?\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,}")
_AFTER_AT = re.compile(r"[^\s@]+")
_WORD_BEFORE = re.compile(r"([^\W\d_]+)\W*$")
_NOT_DIGIT = re.compile(r"[^0-9]+")
#: Words that tell what the number or address after them is.
CUES = ("mail", "email", "contact", "ip", "host", "server", "address", "card", "visa", "payment", "phone", "tel", "call", "mobile", "fax")
#: Documents from which the field's weights are learned, at most.
TRAINING_DOCS = 2_000
#: Least probability of a span that only the field finds.
CONFIDENCE = 0.9
SPANS = "doc_id BIGINT, spans ARRAY<STRUCT<kind: STRING, start: INT, stop: INT, by_pattern: BOOLEAN>>"


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in found.split(".")))
    digits = _NOT_DIGIT.sub("", found)
    return 10 <= len(digits) <= 15 if kind == "phone" else 14 <= len(digits) <= 19 and _luhn(digits)


def _around_at(text: str, before: Callable[[str], int], after: re.Pattern) -> Iterator[tuple[int, int]]:
    """Spans around each ``@``: as many characters as ``before`` counts at its left, and a match of ``after``."""
    at, sign = 0, text.find("@")
    while sign >= 0:
        size = before(text[at:sign])
        found = after.match(text, sign + 1) if size else None
        if found:
            yield sign - size, found.end()
        at = found.end() if found else sign + 1
        sign = text.find("@", at)


def _local_part(head: str) -> int:
    return len(head) - len(head.rstrip(_LOCAL_PART))


def _last_word(head: str) -> int:
    return len(head.rsplit(None, 1)[-1]) if head and not head[-1].isspace() else 0


def _places(text: str) -> Iterator[tuple[int, int]]:
    """Spans that may be personal data, in order: tokens with an ``@``, and number groups between them."""
    at = 0
    for start, stop in [*_around_at(text, _last_word, _AFTER_AT), (len(text), len(text))]:
        yield from (m.span() for m in _NUMBER.finditer(text, at, start))
        if start < stop:
            yield start, stop
        at = stop


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, stop) of each pattern's findings, in order."""
    spans = [(start, 0, stop) for start, stop in _around_at(text, _local_part, _DOMAIN)]
    for number, kind in enumerate(KINDS[1:], 1):
        if number < 3 or "+" in text:
            spans += [(m.start(), number, m.end()) for m in _FIND[kind].finditer(text) if _holds(kind, m[0])]
    return sorted(spans)


def _features(text: str, start: int, stop: int) -> list[int]:
    """Numbers of the features that a mention has."""
    found = text[start:stop]
    digits = sum(c.isdigit() for c in found)
    own = [0, 1 + min(digits, 20)]
    own += [22 + i for i, mark in enumerate(("@", ".", "-", " ", "(")) if mark in found]
    own += [27] * (found[0] == "+") + [28] * (found.count(".") == 3) + [29] * ("." in found.partition("@")[2])
    before = _WORD_BEFORE.search(text, max(0, start - 20), start)
    if before and before[1].lower() in CUES:
        own.append(30 + CUES.index(before[1].lower()))
    return own


N_FEATURES = 30 + len(CUES)
N_LABELS = 1 + len(KINDS)


@dataclass
class Mentions:
    """The mentions of many documents and the links between them."""

    rows: list[int]
    places: list[tuple[int, int]]
    features: np.ndarray
    known: np.ndarray
    near: np.ndarray
    alike: np.ndarray


def _mentions(texts: list[str], spans: list[list[tuple[int, int, int]]]) -> Mentions:
    rows, places, features, known, near, alike = [], [], [], [], [], []
    for row, (text, found) in enumerate(zip(texts, spans, strict=True)):
        last: dict[str, int] = {}
        first = len(rows)
        at = 0
        for start, stop in _places(text):
            while at < len(found) and found[at][2] <= start:
                at += 1
            label = 1 + found[at][1] if at < len(found) and found[at][0] < stop else 0
            node = len(rows)
            rows.append(row)
            places.append((start, stop))
            own = np.zeros(N_FEATURES)
            own[_features(text, start, stop)] = 1
            features.append(own)
            known.append(label)
            if node > first:
                near.append((node - 1, node))
            # Similar mentions share their beginning or end; each links to the last such one.
            plain = re.sub(r"[^0-9a-z@]+", "", text[start:stop].lower())
            for key in {f"<{plain[:8]}", f"{plain[-8:]}>"}:
                if key in last:
                    alike.append((last[key], node))
                last[key] = node
    return Mentions(
        rows, places, np.array(features).reshape(-1, N_FEATURES), np.array(known, np.int64),
        np.array(near, np.int64).reshape(-1, 2), np.array(alike, np.int64).reshape(-1, 2),
    )


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class PrivacyModel:
    """A skip-chain conditional random field over the mentions of each document."""

    def __init__(self, weights: np.ndarray, near: np.ndarray, alike: np.ndarray):
        self.weights, self.near, self.alike = weights, near, alike

    @classmethod
    def fit(cls, texts: list[str]) -> PrivacyModel:
        """Learn from the patterns' findings: a mention without one has label 0."""
        found = _mentions(texts, [pattern_spans(t) for t in texts])
        target = np.eye(N_LABELS)[found.known]
        weights = np.zeros((N_FEATURES, N_LABELS))
        for _ in range(300 if len(target) else 0):
            scores = found.features @ weights
            chance = np.exp(scores - _log_sum(scores, 1)[:, None])
            weights += 2 * (found.features.T @ (target - chance) / len(target) - 1e-4 * weights)

        def links(pairs: np.ndarray) -> np.ndarray:
            """How much more often two labels meet than by chance, as a logarithm."""
            count = np.full((N_LABELS, N_LABELS), 0.5) + np.eye(N_LABELS)
            np.add.at(count, (found.known[pairs[:, 0]], found.known[pairs[:, 1]]), 1)
            count = count + count.T
            share = count.sum(axis=1) / count.sum()
            return np.log(count / count.sum() / np.outer(share, share)).clip(-3, 3)

        return cls(weights, links(found.near), links(found.alike))

    def beliefs(self, found: Mentions, rounds: int = 10) -> np.ndarray:
        """Probabilities of each mention's labels after message passing."""
        own = found.features @ self.weights
        own -= _log_sum(own, 1)[:, None]
        seen = found.known > 0
        own[seen] = np.where(np.eye(N_LABELS)[found.known[seen]] > 0, 0.0, -20.0)
        links = np.concatenate([found.near, found.alike])
        tables = np.concatenate([np.repeat(self.near[None], len(found.near), 0), np.repeat(self.alike[None], len(found.alike), 0)])
        source, target = np.concatenate([links, links[:, ::-1]]).T
        tables = np.concatenate([tables, tables.transpose(0, 2, 1)])
        back = (np.arange(len(source)) + len(links)) % max(1, len(source))
        messages = np.zeros((len(source), N_LABELS))
        belief = own
        for _ in range(rounds if len(links) else 0):
            sent = _log_sum((belief[source] - messages[back])[:, :, None] + tables, 1)
            messages = 0.5 * messages + 0.5 * (sent - _log_sum(sent, 1)[:, None])
            belief = own.copy()
            np.add.at(belief, target, messages)
        return np.exp(belief - _log_sum(belief, 1)[:, None]) if len(belief) else belief

    def spans(self, texts: list[str]) -> list[list[tuple[int, int, int, bool]]]:
        """(start, kind number, stop, by a pattern) of each text, in order."""
        base = [pattern_spans(t) for t in texts]
        found = _mentions(texts, base)
        out = [[(*s, True) for s in own] for own in base]
        if not found.rows:
            return out
        chance = self.beliefs(found)
        label = chance.argmax(axis=1)
        for i in np.flatnonzero((found.known == 0) & (label > 0) & (chance.max(axis=1) >= CONFIDENCE)).tolist():
            start, stop = found.places[i]
            out[found.rows[i]].append((start, int(label[i]) - 1, stop, False))
        return [sorted(own) for own in out]


def fit_privacy_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> PrivacyModel:
    """Learn the field from at most ``TRAINING_DOCS`` documents with numbers or addresses."""
    rows = docs.where(F.col(text_col).rlike("@|[0-9]{4}")).select(F.xxhash64(id_col, text_col).alias("rank"), F.col(text_col).alias("text"))
    # The ranks are chosen first, so that only the texts in question reach the driver.
    ranks = [r["rank"] for r in rows.select("rank").orderBy("rank").limit(TRAINING_DOCS).collect()]
    chosen = rows.where(F.col("rank") <= max(ranks)).limit(TRAINING_DOCS).collect() if ranks else []
    return PrivacyModel.fit([r["text"] for r in sorted(chosen)])


def find_spans(docs: DataFrame, model: PrivacyModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and its spans (kind, start, stop, by_pattern), in code points."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32()), ("by_pattern", pa.bool_())]))
        for batch in batches:
            spans = [
                [{"kind": KINDS[k], "start": a, "stop": b, "by_pattern": p} for a, k, b, p in own]
                for own in model.spans(batch["text"].to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    return texts.mapInArrow(tidy(run), SPANS)


def redact(docs: DataFrame, model: PrivacyModel, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; null texts stay null."""

    def masked(text: str, spans: list) -> str:
        parts, at = [], 0
        for start, kind, stop, _ in spans:
            if start >= at:
                parts += [text[at:start], f"<{KINDS[kind]}>"]
            at = max(at, stop)
        return "".join([*parts, text[at:]])

    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            known = texts.notna()
            plain = texts[known].tolist()
            result = texts.copy()
            result[known] = [masked(text, spans) for text, spans in zip(plain, model.spans(plain), strict=True)]
            yield result

    return docs.withColumn(text_col, F.pandas_udf(tidy(clean), "string")(F.col(text_col)))
