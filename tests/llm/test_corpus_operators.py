"""Corpus operators against brute force and exact round trips, on small made-up rows."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from mealflow.llm import (
    chunk_reuse, embedding_links, exact_dedup, frames, golomb, packing, pii, queries,
    repeated_lines, similar_documents, stages, token_files, toxicity,
)
from mealflow.llm.wordwise import WordwiseEncoder
from pyspark.sql import functions as F

SCHEMA = "doc_id BIGINT, text STRING, source STRING, n BIGINT, keep_id STRING, rep INT, token INT"


def _docs(spark, rows):
    # The last columns bear names that operators use inside.
    return spark.createDataFrame([(i, t, "s", 0, "x", 1, 2) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    words = ["ash", "birch", "cedar", "elm", "fir", "oak", "pine", "yew", "été", "x1"]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(8, 60))) for _ in range(25)]
    near = [t + " end" for t in texts[:8]]
    odd = [None, "", " ", "a  b", "a\tb", "a b", "\n\n", "word " * 3000, texts[0], texts[0].replace(" ", "  ")]
    return list(enumerate(texts + near + odd)) + [(3, texts[3]), (None, texts[4])]


def test_exact_groups(spark, rows):
    got = exact_dedup.exact_groups(_docs(spark, rows)).collect()
    folded = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    groups = {}
    for i, t in folded:
        groups.setdefault(t, []).append(i)
    expected = [
        (i, min(x for x in groups[t] if x is not None), len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in folded]
    assert sorted((r["doc_id"] is None, r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got if r["doc_id"] is not None) == sorted(
        (False, *e) for e in expected if e[0] is not None)
    assert len(got) == len(rows) and sum(r["kept"] for r in got) == len(groups)
    assert exact_dedup.exact_groups(_docs(spark, [])).count() == 0


def test_similar_groups(spark, rows):
    got = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in similar_documents.similar_groups(_docs(spark, rows)).collect()}
    sets = []
    for i, text in rows:
        words = (text or "").lower().split()
        sets.append((i, frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()))
    group = {i: i for i, _ in sets if i is not None}
    for _ in sets:  # the smallest id spreads over links until nothing changes
        for i, a in sets:
            for j, b in sets:
                if None not in (i, j) and a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert got == {(i, len(s), group.get(i)) for i, s in sets}


def test_token_files_and_chunks_equal_the_library(spark, rows, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    byte, word = (Tokenizer.from_file(f"{folder}/{name}") for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    rows = [r for r in rows if r[0] is not None][:-1]
    token_files.write_tokens(_docs(spark, rows), str(tmp_path / "ids"), f"{folder}/byte_bpe_50k.json")
    read = {r["doc_id"]: (r["place"], np.frombuffer(r["ids"], "<u4").tolist()) for r in token_files.read_documents(spark, str(tmp_path / "ids")).collect()}
    coded = {r["doc_id"]: r for r in chunk_reuse.encode_and_decode(_docs(spark, rows), f"{folder}/word_bpe_49k.json").collect()}
    place = 0
    for i, text in sorted(rows):
        ids = [*byte.encode(text or "", add_special_tokens=False).ids, 0]
        assert read[i] == (place, ids)
        place += len(ids)
        ids = word.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(coded[i]["ids"], "<u4").tolist() == ids
        assert coded[i]["decoded"] == word.decode(ids, skip_special_tokens=False)


def test_codes_round_trip():
    rng = np.random.default_rng(3)
    for n in (0, 1, 255, 256, 1000):
        for top in (1, 50_000, 2**32 - 1):
            ids = rng.integers(0, top, n).astype("<u4")
            assert (frames.unpack(frames.pack(ids)) == ids).all()
            assert (frames.unpack(frames.pack(ids), n // 3, n // 2) == ids[n // 3 : n // 2]).all()
        values = np.unique(rng.integers(0, 2**48, n).astype(np.uint64))
        assert (golomb.decode(golomb.encode(values)) == values).all()


def test_repeated_lines_keep_the_first(spark):
    line = "one two three four five six seven eight nine ten"
    docs = _docs(spark, [(1, f"head\n{line}\ntail"), (2, f"{line.upper()}\nrest"), (3, "head"), (4, None), (5, "")])
    found = repeated_lines.repeated_lines(docs)
    assert [tuple(r) for r in found.collect()] == [(2, 0, len(line), 1, 5, 2)]
    cleaned = {r["doc_id"]: r["text"] for r in repeated_lines.remove_lines(docs, found).collect()}
    assert cleaned == {1: f"head\n{line}\ntail", 2: "rest", 3: "head", 4: None, 5: ""}


def test_short_repeated_lines_and_passages(spark):
    # A verse of short lines, one short line in many documents, and a chance match of two.
    verse = ["the ash is tall", "the elm is old", "", "and yew", "so green"]
    texts = ["\n".join(verse), "\n".join(["before", *verse, "after"]), "by chance\nx", "by chance\ny"]
    texts += [f"all rights reserved\n{i}" for i in range(5)]
    found = repeated_lines.repeated_lines(_docs(spark, list(enumerate(texts)))).collect()
    got = sorted((r["doc_id"], texts[r["doc_id"]][r["start"] : r["stop"]], r["first_doc_id"]) for r in found)
    assert got == sorted([(1, line, 0) for line in verse if line] + [(i, "all rights reserved", 4) for i in range(5, 9)])


def test_personal_data(spark):
    # The addresses and numbers are made up for the test.
    text = "é mail a.b@c.example.com, +1 (202) 555-0147 or 10.0.0.256 and 10.0.0.25 card 4111 1111 1111 1111"
    docs = _docs(spark, [(1, text), (2, None), (3, "1" * 5000)])
    model = pii.fit_privacy_model(docs)
    spans = {r["doc_id"]: [(s["kind"], text[s["start"] : s["stop"]]) for s in r["spans"] if s["by_pattern"]] for r in pii.find_spans(docs, model).collect()}
    assert spans == {1: [("email", "a.b@c.example.com"), ("phone", "+1 (202) 555-0147"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111")], 2: [], 3: []}
    assert "<email>" in pii.redact(docs, model).where("doc_id = 1").first()["text"]


def test_privacy_model_learns_from_all_parts_of_a_table(spark, monkeypatch):
    # Made-up addresses and card numbers; the cards stand only in the later rows, far into their texts.
    monkeypatch.setattr(pii, "TRAINING_DOCS", 50)
    monkeypatch.setattr(pii.PrivacyModel, "fit", staticmethod(list))
    late = "word " * 5000 + "card 4111 1111 1111 1111"
    docs = _docs(spark, [(i, f"mail a{i}@c.example.com" if i < 100 else f"{i}@ {late}") for i in range(200)])
    texts = pii.fit_privacy_model(docs.coalesce(1))
    assert len(texts) == 50 and 10 < sum(t.endswith(late) for t in texts) < 40


def test_nearest_examples_are_exact():
    rng = random.Random(2)
    plain, marked = [f"plain{i}" for i in range(40)], [f"bad{i}word" for i in range(12)]
    labels = [i % 4 == 0 for i in range(400)]
    texts = [" ".join(rng.choices(plain, k=20) + (rng.choices(marked, k=4) if y else [])) for y in labels]
    index = toxicity.NearestExamples(list(range(400)), texts, labels, 0.25)
    vectors = [index._weights(index._counts(toxicity.Counter(toxicity.WORD.findall(t)))) for t in texts]
    held = [v for v in vectors if v]
    for vector in held[:20]:
        every = sorted((sum(w * v.get(t, 0) for t, w in vector.items()) for v in held), reverse=True)
        assert np.allclose([s for s, _ in index.nearest(vector)], every[: toxicity.NEIGHBOURS])
    assert index.score("plain1 bad3word bad4word")[0] > 0.5 > index.score("plain1 plain2")[0]
    assert index.score("")[0] < 0.5


def test_embedding_groups(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(30, 8))
    vectors = np.concatenate([base, base[:10] + 0.1 * rng.normal(size=(10, 8)), base[:3]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(90, None), (91, [0.0] * 8), (92, [float("nan")] * 8), (93, [None] * 8)]
    got = {r["vec_id"]: tuple(r)[1:3] for r in embedding_links.linked_embeddings(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    for _ in group:
        group = np.array([group[own].min() for own in links])
    assert got == {i: (int(links[i].sum()) - 1, int(group[i])) for i in range(len(unit))} | {i: (0, i) for i in range(90, 94)}


def test_links_across_many_cells_are_complete(spark, monkeypatch):
    # Pairs near the threshold, in 12 of 64 dimensions, with small cells and parts of cells.
    monkeypatch.setattr(embedding_links, "CELL", 20)
    monkeypatch.setattr(embedding_links, "PART", 50)
    rng = np.random.default_rng(6)
    base, aside = rng.normal(size=(2, 400, 12))
    base /= np.linalg.norm(base, axis=1)[:, None]
    aside -= (aside * base).sum(axis=1)[:, None] * base
    aside /= np.linalg.norm(aside, axis=1)[:, None]
    cosine = rng.uniform(0.9, 0.93, size=(400, 1))
    unit = np.pad(np.concatenate([base, cosine * base + np.sqrt(1 - cosine**2) * aside]), ((0, 0), (0, 52)))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    got = {r["vec_id"]: r["n_links"] for r in embedding_links.linked_embeddings(frame).collect()}
    assert got == {i: int(n) - 1 for i, n in enumerate((unit @ unit.T >= 0.9).sum(axis=1))}


@pytest.mark.parametrize("group_rows", [10_000, 3])  # 3: more groups than tasks
def test_packing_respects_room_and_conflicts(spark, rows, group_rows):
    docs = _docs(spark, rows)
    packed = packing.pack_windows(
        docs, packing.word_count(F.col("text")), F.xxhash64("text"), capacity=100, per_source=3, group_rows=group_rows).collect()
    used, texts = {}, dict(rows)
    for r in packed:
        used.setdefault(r["window"], []).append(r)
    assert sum(r["piece_length"] for r in packed) == sum(len((t or "").split()) for _, t in rows)
    assert sorted(str(r["doc_id"]) for r in packed if r["piece_start"] == 0) == sorted(str(i) for i, _ in rows)
    for own in used.values():
        assert sum(r["piece_length"] for r in own) + own[0]["room_left"] == 100
        filled = [r for r in own if r["piece_length"]]
        inside = [texts[r["doc_id"]] for r in filled if r["doc_id"] is not None]
        assert len(filled) <= 3 and len(inside) == len(set(inside))


def test_best_fit_equals_trying_every_window():
    rng = random.Random(3)
    pieces = [(rng.randint(1, 60), rng.choice("abbb"), rng.choice([None, *range(12)])) for _ in range(400)]
    packer, windows = packing.Packer(100, 2), []
    for length, source, cluster in sorted(pieces, key=lambda p: -p[0]):
        fits = [
            (room, n) for n, (room, sources, clusters) in enumerate(windows)
            if room >= length and sources.count(source) < 2 and (cluster is None or cluster not in clusters)]
        best = min(fits)[1] if fits else len(windows)
        if not fits:
            windows.append((100, [], []))
        room, sources, clusters = windows[best]
        windows[best] = (room - length, [*sources, source], [*clusters, cluster])
        assert packer.place(length, source, cluster) == best


def test_empty_texts_share_a_window(spark):
    docs = _docs(spark, [(i, "") for i in range(4)])
    packed = packing.pack_windows(docs, packing.word_count(F.col("text")), F.xxhash64("text")).collect()
    assert len(packed) == 4 and len({r["window"] for r in packed}) == 1


def test_windows_are_filled_by_tokens(spark, rows, tmp_path):
    # A long text without spaces is one word but many tokens.
    docs = _docs(spark, [*rows, (99, "ab1-" * 3000)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    coder = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    sizes = {}
    for i, text in [*rows, (99, "ab1-" * 3000)]:
        sizes[i] = sizes.get(i, 0) + len(coder.encode(text or "", add_special_tokens=False).ids)
    for packed in (queries.packed_windows(spark, str(tmp_path)), stages.in_windows(spark, docs, str(tmp_path))):
        got = {}
        for r in packed.collect():
            got[r["doc_id"]] = got.get(r["doc_id"], 0) + r["piece_length"]
        assert got == sizes


def test_exact_stage_keeps_one_row_of_each_text(spark, rows):
    kept = stages.without_exact_copies(spark, _docs(spark, rows), "")
    assert kept.columns == _docs(spark, []).columns
    assert kept.count() == len({re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t in rows})


def test_a_word_is_encoded_once_whatever_mark_follows_it(monkeypatch):
    coder = WordwiseEncoder(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    # Made-up texts with marks and line breaks at which a token may or may not start.
    texts = ["so meals, meals. meals! meals", "so meals.\nMeals:\n\nmeals;\n meals?", "it's. 7.5,é. _.a ².x \n.b", ""]
    sent, plain = [], coder._encoded
    spaced = coder._encoded_with_space
    monkeypatch.setattr(coder, "_encoded", lambda words: sent.extend(words) or plain(words))
    monkeypatch.setattr(coder, "_encoded_with_space", lambda words: sent.extend(words) or spaced(words))
    ids, starts = coder.encode(pa.array(texts))
    for n, text in enumerate(texts):
        assert ids[starts[n]:starts[n + 1]].tolist() == coder.tokenizer.encode(text, add_special_tokens=False).ids
    assert sent.count(" meals") == 1 and not {" meals,", " meals.", " meals!"} & set(sent)


class _Counted:
    """A tokenizer that counts the characters it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.characters = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.characters += sum(map(len, texts))
        return self.tokenizer.encode_batch_fast(texts, **options)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_wide_spaces_do_not_bring_known_words_back(name):
    coder = WordwiseEncoder(f"{os.environ['TOKENIZER_DIR']}/{name}")
    plain, coder.tokenizer = coder.tokenizer, _Counted(coder.tokenizer)
    # Made-up text with runs of white space, accents, a second alphabet and a special token.
    texts = [f"Meals  of day {n}.\n\n\tServed à la carte, café; кофе, чай.\n<|endoftext|> 7.5\u00a0 % \u2003x " * 3 for n in range(300)]
    ids, starts = coder.encode(pa.array(texts))
    assert coder.tokenizer.characters < sum(map(len, texts)) / 5
    for n, text in enumerate(texts):
        assert ids[starts[n]:starts[n + 1]].tolist() == plain.encode(text, add_special_tokens=False).ids
    assert coder.count(pa.array(texts)).tolist() == np.diff(starts).tolist()


def test_a_full_memory_keeps_words_in_use(monkeypatch):
    monkeypatch.setattr("mealflow.llm.wordwise.MAX_WORDS", 3)
    coder = WordwiseEncoder(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    coder.count(pa.array(["soup with rice and beans"]))
    coder.tokenizer = _Counted(coder.tokenizer)
    assert coder.count(pa.array(["soup with rice and peas"])).tolist() == [len(coder.tokenizer.tokenizer.encode("soup with rice and peas").ids)]
    assert coder.tokenizer.characters == len(" peas") and " beans" not in coder.memory
