"""Licences stated in documents, by word-bigram overlap with templates.

A text is normalised to lower-case words, whatever its line breaks, comment marks and
punctuation. Every stretch of as many words as a template has is compared with it by the
Dice coefficient of their distinct word bigrams: twice the shared ones over the sum of both
counts. Stretches start at every sixteenth of the template's length (at every word for
short notices); those near the end of a text are shorter.

Sizes rule out most templates beforehand: one that reaches the wanted score must share so
many of its bigrams with the text that it has one of any few of them. Texts without a word
of those are passed over first, then templates that share too little with the whole text.

Where stretches overlap by more than half of the shorter one, the one that explains most of
the text stays, so a full licence is reported once and not also by its first sentence.

Null and empty texts match nothing. Very long texts are compared whole. Rows with the same
id are judged apart. On equal scores the first stretch, then the first template by name, is
reported.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mealflow.llm.license_texts import TEMPLATES

THRESHOLD = 0.75
#: Stretches begin at this many places per length of a template.
STARTS_PER_TEMPLATE = 16


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(text, "[^\\p{L}\\p{N}]+", " ")), " ")


def _bigrams(words: Column) -> Column:
    """The bigram that starts at each word but the last."""
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.slice(pairs, 1, F.size(words) - 1)


def _constant(values: list[str]) -> Column:
    """An array of fixed strings as one literal, which plans take up faster than one for each string."""
    return F.split(F.lit("\n".join(values)), "\n")


def _computed(frame: DataFrame, **values: Column) -> DataFrame:
    """``frame`` with costly columns that later steps read instead of computing them again."""
    return frame.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in values.items()]))))


def template_words(text: str) -> list[str]:
    return re.sub(r"[\W_]+", " ", text.lower()).split()


def template_bigrams(text: str) -> list[str]:
    """The distinct word bigrams of a template."""
    words = template_words(text)
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:], strict=False)))


def least_shared(n_bigrams: int, threshold: float) -> int:
    """How many of a template's bigrams any text shares with it that reaches ``threshold``."""
    # With s shared, the score is at most 2s / (s + n), when the text has no other bigrams.
    return max(1, math.ceil(n_bigrams * threshold / (2 - threshold) - 1e-9))


def telling_parts(templates: dict[str, str] = TEMPLATES, threshold: float = THRESHOLD) -> tuple[list[str], list[str]]:
    """Words, and bigrams of short words, of which every text that matches a template has at least one.

    A match cannot miss all of any ``n - least_shared + 1`` bigrams. Those with the longest
    words are taken, as such words are rare elsewhere.
    """
    found: set[str] = set()
    phrases: set[str] = set()
    for text in templates.values():
        rest = template_bigrams(text)
        spare = least_shared(len(rest), threshold) - 1
        for word in sorted({w for w in template_words(text) if len(w) > 3}, key=lambda w: (-len(w), w)):
            if len(rest) <= spare:
                break
            found.add(word)
            rest = [b for b in rest if word not in b.split()]
        phrases |= set(rest[:len(rest) - spare] if len(rest) > spare else [])
    # A word that contains another one is found with it.
    return sorted(w for w in found if not any(o != w and o in w for o in found)), sorted(phrases)


def _may_match(lower: Column, templates: dict[str, str], threshold: float) -> Column:
    words, phrases = telling_parts(templates, threshold)
    spaced = "|".join(phrase.replace(" ", r"[^\p{L}\p{N}]+") for phrase in phrases)
    told = F.exists(_constant(words), lambda word: F.contains(lower, word)) if words else F.lit(False)
    return told | lower.rlike(spaced) if phrases else told


def _constant_templates(templates: dict[str, str], threshold: float) -> Column:
    """The templates with their sizes and bigrams, as one constant array."""
    rows = []
    for license, text in templates.items():
        own, length = template_bigrams(text), len(template_words(text)) - 1
        rows.append({"license": license, "length": length, "step": max(1, length // STARTS_PER_TEMPLATE),
                     "least": least_shared(len(own), threshold), "bigrams": own})
    return F.from_json(F.lit(json.dumps(rows)), "ARRAY<STRUCT<license STRING, length INT, step INT, least INT, bigrams ARRAY<STRING>>>")


def _stretches(bigrams: Column, template: Column, threshold: float) -> Column:
    """Places where ``template`` may stand in a document, with their scores, as an array."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(bigrams) - 1, F.lit(0)), template["step"])

    def scored(start: Column) -> Column:
        stretch = F.slice(bigrams, start + 1, template["length"])
        return F.struct(
            template["license"].alias("license"), start.alias("first_word"),
            (F.least(start + template["length"], F.size(bigrams)) + 1).alias("end_word"),
            F.size(F.array_intersect(template["bigrams"], stretch)).alias("shared"),
            (F.size(F.array_distinct(stretch)) + F.size(template["bigrams"])).alias("both"))

    return F.filter(F.transform(starts, scored), lambda s: 2 * s["shared"] >= threshold * s["both"])


def license_matches(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    threshold: float = THRESHOLD, templates: dict[str, str] = TEMPLATES,
) -> DataFrame:
    """One row per place: doc_id, license, dice, first_word, n_words, passage.

    ``first_word`` counts the document's normalised words from 0, and ``passage`` holds those of the match.
    """
    texts = _computed(
        docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text")),
        lower=F.lower("text")).drop("text")
    texts = _computed(texts.where(_may_match(F.col("lower"), templates, threshold)), words=_words(F.col("lower"))).drop("lower")
    texts = _computed(texts, bigrams=_bigrams(F.col("words")))
    every = sorted({b for text in templates.values() for b in template_bigrams(text)})
    texts = _computed(texts, known=F.array_intersect("bigrams", _constant(every))).where(F.size("known") > 0)
    likely = F.filter(
        _constant_templates(templates, threshold), lambda t: F.size(F.array_intersect(t["bigrams"], "known")) >= t["least"])
    found = _computed(texts, found=F.flatten(F.transform(likely, lambda t: _stretches(F.col("bigrams"), t, threshold))))
    places = _computed(found.where(F.size("found") > 0), places=F.transform("found", lambda at: F.struct(
        *[at[name].alias(name) for name in ("license", "first_word", "end_word", "shared", "both")],
        F.concat_ws(" ", F.slice("words", at["first_word"] + 1, at["end_word"] - at["first_word"])).alias("passage"))))
    return _best_of_overlapping(places.select("doc_id", "row", F.inline("places")), max(len(template_words(t)) for t in templates.values()))


def _best_of_overlapping(places: DataFrame, longest: int) -> DataFrame:
    """Places that no better one of the same text overlaps by more than half of the shorter."""
    # Shared bigrams less the mean number of those that only one side has.
    rank = F.struct((F.col("both") / 2 - 2 * F.col("shared")).alias("cost"), F.col("first_word"), F.col("license"), F.col("end_word"))
    near = Window.partitionBy("row").orderBy("first_word").rangeBetween(-longest, longest)
    own = places.withColumn("own", rank).withColumn("near", F.collect_list("own").over(near))

    def beaten_by(other: Column) -> Column:
        overlap = F.least(other["end_word"], F.col("end_word")) - F.greatest(other["first_word"], F.col("first_word"))
        shorter = F.least(other["end_word"] - other["first_word"], F.col("end_word") - F.col("first_word"))
        return (other < F.col("own")) & (2 * overlap > shorter)

    return own.where(~F.exists("near", beaten_by)).select(
        "doc_id", "license", (2 * F.col("shared") / F.col("both")).alias("dice"), "first_word",
        (F.col("end_word") - F.col("first_word")).alias("n_words"), "passage")
