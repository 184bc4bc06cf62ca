"""Licence scans: wrapped licences inside longer files, and a brute-force comparison of every stretch of words."""

import random
import textwrap

import pytest

from mealflow.llm import licenses
from mealflow.llm.license_texts import LICENSES, NOTICES

SCHEMA = "doc_id LONG, text STRING, license STRING, words INT, row INT"


def _matches(spark, texts, **options):
    # The last columns bear names that the operator uses inside.
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA)
    return sorted((r["doc_id"], r["first_word"], r["license"], r["dice"]) for r in licenses.license_matches(docs, **options).collect())


@pytest.mark.parametrize("name", LICENSES)
def test_a_wrapped_licence_inside_a_file_is_found_once(spark, name):
    comment = textwrap.fill(" ".join(LICENSES[name].split()), 72, initial_indent=" * ", subsequent_indent=" * ")
    code = "int main(void) { return 0; }\n" * 40
    found = _matches(spark, [f"/*\n * Copyright (c) 2024 Some Body\n *\n{comment}\n */\n{code}", code])
    assert [(doc, license) for doc, _, license, _ in found] == [(0, name)]
    assert found[0][3] > 0.9


def test_two_licences_in_one_file_are_both_found(spark):
    both = LICENSES["MIT text"] + "\nParts of this file come from elsewhere.\n" + LICENSES["BSD-2-Clause text"]
    assert [m[2] for m in _matches(spark, [both])] == ["MIT text", "BSD-2-Clause text"]


def test_notices_in_running_text(spark):
    texts = ["text\nReleased under the MIT license", "It was released under the MIT License, they say.", "the license of it",
             None, "", "license", "Released under the MIT license. " * 3, "Released under the MIT license"]
    assert [(doc, license) for doc, _, license, _ in _matches(spark, texts)] == [(0, "MIT"), (1, "MIT"), *[(6, "MIT")] * 3, (7, "MIT")]
    assert _matches(spark, []) == []


def test_every_text_with_a_close_stretch_is_found(spark):
    rng = random.Random(3)
    names = ["MIT grant", "GPL-3.0", "CC-BY-SA-4.0", "BSD grant"]
    templates = {name: NOTICES[name] for name in names}
    texts = []
    for _ in range(150):
        words = licenses.template_words(templates[rng.choice(names)])
        words = [w for w in words if rng.random() > rng.choice([0, 0.1, 0.2])]
        texts.append(" ".join(["some", "other"] * rng.randrange(9) + words + ["words"] * rng.randrange(9)))

    def close(text, template):
        own, length = set(licenses.template_bigrams(template)), len(licenses.template_words(template)) - 1
        words = text.split()
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
        step = max(1, length // licenses.STARTS_PER_TEMPLATE)
        stretches = [set(pairs[at:at + length]) for at in range(0, max(1, len(pairs)), step)]
        return any(2 * len(own & s) >= 0.75 * (len(own) + len(s)) for s in stretches)

    expected = {i for i, text in enumerate(texts) if any(close(text, t) for t in templates.values())}
    assert 20 < len(expected) < 150
    assert {m[0] for m in _matches(spark, texts, templates=templates)} == expected
