"""Telling phrases against a brute-force count, on small made-up texts."""

import random
import re
from collections import Counter

import pytest

from mealflow.llm import phrases


def _expected(rows, top, min_count):
    counts, total = {}, Counter()
    for lang, text in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in found.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and p in (q[:2], q[1:]) for q, b in found.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(14)] + ["Été", "ÉTÉ", "a b", "it's", "x\x1cy"]
    fixed = ["red hot chili", "New York", "w1 w2 w3", "b b b", "b b"]
    texts = []
    for i in range(500):
        text = " ".join(rng.choice(words if rng.random() < 0.7 else fixed) for _ in range(rng.randint(0, 40)))
        texts.append((rng.choice(["en", "en", "de", None]), re.sub(" ", lambda _: rng.choice([" ", " ", "\t", "  ", ". ", "\n", "\x0b"]), text)))
    return [*texts, ("en", None), ("fr", ""), ("fr", "one two"), ("es", "w1 w2 " * 3000), ("es", "w1 w2 " * 3000)]


@pytest.mark.parametrize("top", [4, 2000])
def test_phrases_equal_a_brute_force_count(spark, rows, top):
    # A short list needs several thresholds; tiny maps make pairs share bits.
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang STRING, text STRING, n INT, first STRING")
    assert sorted(tuple(r) for r in phrases.telling_phrases(docs, top, 5, map_bits=8).collect()) == _expected(rows, top, 5)


def test_no_texts_give_no_phrases(spark):
    assert phrases.telling_phrases(spark.createDataFrame([], "lang STRING, text STRING")).count() == 0
