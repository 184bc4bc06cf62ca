"""Repeated passages against a brute-force comparison, on small made-up texts."""

import random
import re

from mealflow.llm.repeated_lines import remove_lines
from mealflow.llm.repeated_passages import repeated_passages

SCHEMA = "doc_id BIGINT, text STRING, start INT, digest STRING"


def _runs(text, least):
    spans = [(m.start() + len(m[0]) - len(m[0].lstrip()), m.end()) for m in re.finditer(r"[^.!?\n]+[.!?]*", text) if m[0].strip()]
    for i, (start, _) in enumerate(spans):
        words = []
        for a, stop in spans[i:]:
            words += text[a:stop].lower().split()
            if len(words) >= least:
                yield start, start + len(text[start:stop].rstrip()), tuple(words)
                break


def test_passages_equal_a_brute_force_comparison(spark):
    rng = random.Random(5)
    sentences = [" ".join(rng.choices("ash birch cedar elm fir oak été".split(), k=rng.randint(1, 9))) + rng.choice(".!?\n") for _ in range(40)]
    rows = [(i, rng.choice(["", "\n", " "]).join(s if rng.random() < 0.8 else s.upper() for s in rng.choices(sentences, k=12))) for i in range(60)]
    rows += [(90, rows[0][1]), (91, None), (92, ""), (93, "word " * 30_000), (94, "word " * 30_000), (None, rows[1][1])]
    held = {}
    for i, text in rows:
        for start, stop, words in _runs(text or "", 6):
            held.setdefault(words, []).append((-1 if i is None else i, start, stop))
    expected = sorted((i, a, b, *min(own)[:2], len(own)) for own in held.values() if len(own) > 1 for i, a, b in own if (i, a) != min(own)[:2])
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)
    got = sorted(tuple(-1 if v is None else v for v in r) for r in repeated_passages(docs, min_words=6).collect())
    assert got == expected and len(got) > 20
    assert repeated_passages(docs.limit(0)).count() == 0


def test_a_passage_inside_other_lines_is_removed_once(spark):
    passage = "One two three four five six. Seven eight nine ten eleven. Twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen twenty twenty-one."
    docs = spark.createDataFrame([(1, f"Before. {passage} After."), (2, f"Other text. {passage} More of it.")], "doc_id BIGINT, text STRING")
    cleaned = {r["doc_id"]: r["text"] for r in remove_lines(docs, repeated_passages(docs)).collect()}
    assert cleaned == {1: f"Before. {passage} After.", 2: "Other text. More of it."}
