"""Conversations put into the form that chat models train on, with the fewest changes.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. Edits lead there: Keep a turn (free), Rerole it to user or assistant
(2), Delete it (3) or Insert an empty one (2). Blank turns and repeats of an earlier turn
have to go; a turn cut off in mid-sentence may stay, which costs 1. ``plan_repairs`` finds
the cheapest edits of each conversation, ``apply_repairs`` carries them out.

Turns are dealt out by conversation and sorted, and a task reads them as a stream: what it
carries from turn to turn, across Arrow batches, is the cheapest way into each of the four
states a conversation can be in. How each state was reached takes one byte per turn. A very
long conversation hands these bytes on in pieces, so a task's memory stays bounded.
Repeats are found by Spark beforehand, on digests, so no task remembers earlier turns, and
planning moves no texts.

Turns are ordered by number, null first, then by role and a digest of the text, so copies
stand side by side. Null roles and texts count as empty, null conversation ids as one
conversation. Among equally cheap plans the first in the order D, I, K, R is taken.
An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_OFF = 1
BLANK, REPEATED, TRUNCATED, SOUND = 3, 2, 1, 0
#: Turns after which the edits of a long conversation are handed on.
PIECE = 1 << 20
NEVER = float("inf")

# A conversation is at its start, after a system, a user or an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
#: Turns to insert before a conversation may end.
_MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

COUNTS = "gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, cost BIGINT"
PIECES = f"conv_id BIGINT, piece INT, starts ARRAY<INT>, edits ARRAY<STRING>, state INT, tail STRING, {COUNTS}"
TURNS = "conv_id BIGINT, place BIGINT, turn BIGINT, role STRING, text STRING, edit STRING, sha256 STRING"


def _ways(initial: str, fault: int) -> list[list[tuple[int, int, str]]]:
    """Per state after a turn of this kind: (state before, cost, edits), the cheapest for each state before."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        state = before
        for inserted in range(3):
            after = {DELETE: state}
            if fault < REPEATED:
                after[REROLE] = _NEXT[state]
                if (initial, state) in _KEPT:
                    after[KEEP] = _KEPT[initial, state]
            for edit, to in after.items():
                cost = inserted * COST[INSERT] + COST[edit] + CUT_OFF * (fault == TRUNCATED and edit != DELETE)
                way = cost, INSERT * inserted + edit
                best[before, to] = min(best.get((before, to), way), way)
            state = _NEXT[state]
    return [[(before, *best[before, to]) for before in range(4) if (before, to) in best] for to in range(4)]


WAYS = {(initial, fault): _ways(initial, fault) for initial in ("s", "u", "a", "") for fault in range(4)}
#: All (state before, edits) by number, so that a byte names one.
STEPS = sorted({(before, edits) for ways in WAYS.values() for to in ways for before, _, edits in to})
_NUMBER = {step: number for number, step in enumerate(STEPS)}


class _Plan:
    """The cheapest edits of one conversation, turn by turn.

    ``rank`` orders the states by the edits that led to them, which settles ties.
    """

    def __init__(self, conv_id: int | None):
        self.conv_id, self.piece = conv_id, 0
        self.cost, self.rank, self.steps = [0, NEVER, NEVER, NEVER], [0, 1, 2, 3], bytearray()
        self.faults, self.illegal, self.last = [0] * 4, 0, None
        self.low = self.high = None
        self.distinct = 0

    def add(self, turn: int | None, initial: str, fault: int) -> None:
        self.faults[fault] += 1
        self.illegal += self.last is not None and self.last + initial not in ("su", "ua", "au")
        self.last = initial
        if turn is not None:
            self.distinct += turn != self.high
            self.low, self.high = turn if self.low is None else self.low, turn
        cost, rank = self.cost, self.rank
        found = [
            min([(cost[x] + c, rank[x], edits, x) for x, c, edits in ways], default=(NEVER, 4, "", START))
            for ways in WAYS[initial if initial in ("s", "u", "a") else "", fault]]
        self.steps += bytes([_NUMBER.get((x, edits), 0) for _, _, edits, x in found])
        self.cost = [f[0] for f in found]
        order = sorted(range(4), key=lambda y: found[y][1:3])
        self.rank = [order.index(y) for y in range(4)]

    def _traced(self) -> tuple[list[int], list[str]]:
        """Where the ways to each state began in this piece, and their edits."""
        starts, edits = [], []
        for state in range(4):
            own = []
            if self.cost[state] < NEVER:
                for at in range(len(self.steps) - 4, -1, -4):
                    state, step = STEPS[self.steps[at + state]]
                    own.append(step)
            starts.append(state)
            edits.append("".join(reversed(own)))
        return starts, edits

    def hand_on(self) -> dict:
        """The edits so far as a row; planning goes on from here."""
        starts, edits = self._traced()
        row = {"conv_id": self.conv_id, "piece": self.piece, "starts": starts, "edits": edits}
        self.piece, self.steps = self.piece + 1, bytearray()
        return row

    def finish(self) -> dict:
        cost, _, state = min((self.cost[x] + COST[INSERT] * n, self.rank[x], x) for x, n in _MISSING.items())
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.distinct
        return self.hand_on() | {
            "state": state, "tail": INSERT * _MISSING[state], "gaps": gaps, "blank": self.faults[BLANK], "duplicate": self.faults[REPEATED],
            "truncated": self.faults[TRUNCATED], "illegal": self.illegal, "cost": cost}


def _planned(piece: int):
    kinds = {"conv_id": pa.int64(), "piece": pa.int32(), "starts": pa.list_(pa.int32()), "edits": pa.list_(pa.string()), "state": pa.int32(), "tail": pa.string()}
    kinds |= dict.fromkeys([c.split(" ")[0] for c in COUNTS.split(", ")], pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = None
        for batch in batches:
            done = []
            for conv_id, turn, initial, fault in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "initial", "fault")), strict=True):
                if plan is None or plan.conv_id != conv_id:
                    done += [plan.finish()] if plan else []
                    plan = _Plan(conv_id)
                elif len(plan.steps) >= 4 * piece:
                    done.append(plan.hand_on())
                plan.add(turn, initial, fault)
            yield pa.RecordBatch.from_pylist(done, pa.schema(kinds))
        if plan:
            yield pa.RecordBatch.from_pylist([plan.finish()], pa.schema(kinds))

    return run


def _ordered(turns: DataFrame, *first: str) -> DataFrame:
    """Each conversation in one task, its turns in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "digest")


def _turns(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
        F.unhex(F.sha2(text, 256)).alias("digest"))


def _fault(repeated: Column) -> Column:
    space = r"[\x20\x09-\x0D]"
    return (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), BLANK).when(repeated, REPEATED)
        .when(~F.col("text").rlike(rf"[.!?]{space}*\z"), TRUNCATED).otherwise(SOUND))


def plan_repairs(turns: DataFrame, piece: int = PIECE) -> DataFrame:
    """One row per conversation: its faults, the cost of the cheapest repair and the edits as ``audit``.

    ``turns`` has conv_id, turn, role and text. A turn counts under its first fault of blank,
    duplicate and truncated; ``illegal`` counts neighbours whose roles don't follow each
    other, ``gaps`` the turn numbers missing between the first and the last.
    """
    marked = _turns(turns).withColumn("fault", _fault(F.lit(False))).drop("text")
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    faults = marked.withColumn(
        "fault", F.when((F.col("fault") < BLANK) & (F.row_number().over(earlier) > 1), REPEATED).otherwise(F.col("fault")))
    rows = _ordered(faults).select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
    pieces = rows.mapInArrow(_planned(piece), PIECES)
    counts = [c.split(" ")[0] for c in COUNTS.split(", ")]
    whole = pieces.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("piece", "starts", "edits")), asc=False).alias("pieces"),
        F.max_by(F.struct("state", "tail", *counts), "piece").alias("end"))
    joined = F.aggregate(
        "pieces", F.struct(F.col("end.state").alias("state"), F.col("end.tail").alias("audit")),
        lambda own, p: F.struct(p["starts"][own["state"]].alias("state"), F.concat(p["edits"][own["state"]], own["audit"]).alias("audit")))
    return whole.select("conv_id", *[f"end.{c}" for c in counts], joined["audit"].alias("audit"))


class _Repair:
    """Carries out the edits of one conversation as its turns come by."""

    def __init__(self, conv_id: int | None, audit: str):
        self.conv_id, self.audit, self.at, self.place = conv_id, audit, 0, 0
        self.last, self.sha = "", hashlib.sha256()

    def _out(self, turn: int | None, role: str | None, text: str, edit: str) -> dict:
        role = role or ("assistant" if self.last == "u" else "user")
        self.sha.update(f"{chr(10) if self.place else ''}{role}:{text}".encode())
        self.last, self.place = role[:1], self.place + 1
        return {"conv_id": self.conv_id, "place": self.place - 1, "turn": turn, "role": role, "text": text, "edit": edit, "sha256": self.sha.hexdigest()}

    def inserted(self) -> Iterator[dict]:
        while self.audit[self.at : self.at + 1] == INSERT:
            self.at += 1
            yield self._out(None, None, "", INSERT)

    def turn(self, turn: int | None, role: str, text: str) -> Iterator[dict]:
        yield from self.inserted()
        edit = self.audit[self.at]
        self.at += 1
        if edit != DELETE:
            yield self._out(turn, role if edit == KEEP else None, text, edit)


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, place (from 0), the former turn number, role, text and edit.

    ``sha256`` is the digest of the conversation up to this turn, as lines ``role:text``, so
    equal beginnings can be found by it; that of the last turn stands for the whole.
    """
    names = [c.strip().split(" ")[0] for c in TURNS.split(",")]
    kinds = pa.schema(zip(names, [pa.int64()] * 3 + [pa.string()] * 4, strict=True))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            out = []
            for conv_id, audit, turn, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "turn", "role", "text")), strict=True):
                if audit is None:
                    out += own.turn(turn, role, text)
                else:
                    out += own.inserted() if own else []
                    own = _Repair(conv_id, audit)
            yield pa.RecordBatch.from_pylist(out, kinds)
        if own:
            yield pa.RecordBatch.from_pylist(list(own.inserted()), kinds)

    # The plan of a conversation comes before its turns.
    rows = _turns(turns).withColumns({"audit": F.lit(None).cast("string"), "is_turn": F.lit(True)}).unionByName(
        plans.select("conv_id", "audit", F.lit(False).alias("is_turn")), allowMissingColumns=True)
    return _ordered(rows, "is_turn").select("conv_id", "audit", "turn", "role", "text").mapInArrow(run, TURNS)
