"""The one-pass search for personal data against the plain patterns, and on very long texts."""

import random
import re
import time

from mealflow.llm import pii


def test_findings_equal_the_plain_patterns():
    # Made-up fragments of addresses and numbers in all orders.
    rng = random.Random(4)
    parts = ["a", "b.c", "@", "@", ".", "-", "%", " ", "é", "1", "12", "255", "256", "0010", "+1", "(", ")", "4111 1111 1111 1111", "x@y.z", "\n", "."]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        expected = sorted(
            (m.start(), number, m.end()) for number, kind in enumerate(pii.KINDS)
            for m in re.finditer(pii.PATTERNS[kind], text) if kind == "email" or pii._holds(kind, m[0]))
        assert pii.pattern_spans(text) == expected, text


def test_long_texts_without_spaces_take_seconds():
    model = pii.PrivacyModel.fit(["mail a@b.example.com and call +1 202 555 0147"] * 3)
    n = 1_000_000
    texts = ["x" * n, "x" * n + "@", "a@" * (n // 2), "1" * n, "1." * (n // 2), "@" + "a." * (n // 2), "+" * n, "x" * n + "@b.example.com"]
    begin = time.monotonic()
    found = [model.spans([text])[0] for text in texts]
    assert time.monotonic() - begin < 60
    assert [s for s in found[-1] if s[3]] == [(0, 0, n + 14, True)]
