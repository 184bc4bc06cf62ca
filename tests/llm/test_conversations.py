"""Conversation repair against a search over all edits, on small made-up chats."""

import hashlib
import heapq
import random
import re

from mealflow.llm import conversations

SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, place INT, audit STRING"


def _expected(rows):
    """Faults, cost, edits and repaired turns by trying edits in order of cost, then of letters."""
    faults, seen = [], set()
    for _, role, text in rows:
        inked = re.sub(r"[\x20\x09-\x0D]", "", text)
        faults.append("blank" if not inked else "duplicate" if (role, text) in seen else "" if inked[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap = [(0, "", 0, ())]
    while True:
        cost, audit, at, out = heapq.heappop(heap)
        roles = "".join(role[:1] or "-" for role, _ in out)
        if not re.fullmatch(r"(s?(ua)*u?)?", roles):
            continue
        if at == len(rows) and re.fullmatch(r"(s?(ua)+)?", roles):
            break
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, (*out, (role, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, out))
            if faults[at] in ("", "truncated"):
                cost += faults[at] == "truncated"
                heapq.heappush(heap, (cost, audit + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2, audit + "R", at + 1, (*out, (new, text))))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit), list(out)


def _chats(seed, n):
    rng = random.Random(seed)
    for conv_id in range(n):
        turns = sorted(rng.sample(range(-3, 12), rng.randint(1, 6)))
        rows = []
        for i, turn in enumerate(turns):
            role = rng.choice(["system", "tool", "", "user", "assistant"]) if rng.random() < 0.3 else ("user", "assistant")[i % 2]
            rows.append((None if i == 0 and rng.random() < 0.3 else turn, role, rng.choice(["Hi.", "Yes! \n", "well", "", " \t", f"No {i}?", "é"])))
            if rng.random() < 0.2:
                rows.append(rows[-1])
        yield conv_id, rows


def _check(spark, chats, piece):
    rows = [(c, t, role, text, 1, "x") for c, own in chats.items() for t, role, text in own]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA)
    plans = conversations.plan_repairs(docs, piece)
    repaired = {}
    for r in conversations.apply_repairs(docs, plans).collect():
        repaired.setdefault(r["conv_id"], []).append(r)
    got = {r["conv_id"]: tuple(r)[1:] for r in plans.collect()}
    assert got.keys() == chats.keys()
    for conv_id, own in chats.items():
        plan, turns = _expected(own)
        assert got[conv_id] == plan, own
        found = sorted(repaired.get(conv_id, []), key=lambda r: r["place"])
        assert [(r["role"], r["text"]) for r in found] == turns
        if turns:
            assert found[-1]["sha256"] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in turns).encode()).hexdigest()


def test_repairs_are_the_cheapest(spark):
    _check(spark, dict(_chats(7, 400)), conversations.PIECE)


def test_long_conversations_are_planned_in_pieces(spark):
    # The first turn's fate may depend on the last one, many pieces later.
    chats = dict(_chats(8, 60)) | {1000: [(i, "user", f"{i}.") for i in range(9)], None: [(1, "user", "Null id.")]}
    _check(spark, chats, 2)


def test_nulls_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, None, None, None, 1, ""), (2, 1, None, "Hi.", 1, "")], SCHEMA)
    assert {r["conv_id"]: (r["cost"], r["audit"]) for r in conversations.plan_repairs(docs).collect()} == {1: (3, "D"), 2: (3, "D")}
    empty = conversations.plan_repairs(docs.limit(0))
    assert empty.count() == 0 and conversations.apply_repairs(docs.limit(0), empty).count() == 0
