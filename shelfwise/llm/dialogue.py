"""Repair of conversations with lost, repeated, emptied or mislabelled turns.

A whole conversation is an optional system turn, then user and assistant turns
in pairs.  Keeping a turn is free, giving it the other role costs 2, deleting it
3 and inserting an empty turn 2; a truncated turn that stays costs 1 more, and
blank and repeated turns must go.  The cheapest edits are a shortest path through
the lattice of (turns read, role written last).  It is searched from both ends
until no cheaper or equal meeting is left; among the cheapest paths, the one whose
letters (D, I, K, R for delete, insert, keep, rerole) come first is taken.

Conversations are sorted by turn and streamed, one after the other.  Long ones are
solved in pieces: of three clean turns in proper order every cheapest repair
keeps the middle one, so what lies before and after it can be solved apart.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = " \t\n\v\f\r"
#: What has been written so far: nothing, a system turn, a user turn last, an answer last.
NOTHING, SYSTEM, USER, ANSWER = range(4)
#: The state after keeping a turn, by the first letter of its role and the state before.
KEPT = {
    ("s", NOTHING): SYSTEM, ("u", NOTHING): USER, ("u", SYSTEM): USER, ("u", ANSWER): USER, ("a", USER): ANSWER,
}
ROLES = {USER: "user", ANSWER: "assistant"}
PIECE_TURNS = 64
BATCH_ROWS, BATCH_CHARS = 10_000, 4_000_000


class Turn(NamedTuple):
    initial: str
    fault: str  # blank, duplicate, truncated or nothing
    role: str = ""
    text: str = ""


def _follower(state: int) -> int:
    """The only role that may be inserted or given now."""
    return ANSWER if state == USER else USER


def _steps(turns: list[Turn], node: int) -> Iterator[tuple[str, int, int]]:
    """Edits possible at a node, as (letter, cost, next node)."""
    at, state = divmod(node, 4)
    yield "I", 2, 4 * at + _follower(state)
    if at < len(turns):
        turn, after = turns[at], 4 * (at + 1)
        yield "D", 3, after + state
        if turn.fault not in ("blank", "duplicate"):
            extra = int(turn.fault == "truncated")
            yield "R", 2 + extra, after + _follower(state)
            if (kept := KEPT.get((turn.initial, state))) is not None:
                yield "K", extra, after + kept


def _steps_back(turns: list[Turn], node: int) -> Iterator[tuple[str, int, int]]:
    """Edits that lead to a node, as (letter, cost, node before)."""
    at = node // 4
    for before in range(max(0, 4 * at - 4), 4 * at + 4):
        for letter, cost, reached in _steps(turns, before):
            if reached == node:
                yield letter, cost, before


def cheapest_edits(turns: list[Turn], start: int = NOTHING, ends: tuple[int, ...] = (NOTHING, ANSWER)) -> tuple[int, str]:
    """Cost and letters of the cheapest repair from one state to one of ``ends``."""
    goals = [4 * len(turns) + state for state in ends]
    steps, far, done = (_steps, _steps_back), ({start: 0}, dict.fromkeys(goals, 0)), ({}, {})
    heaps = ([(0, start)], [(0, goal) for goal in goals])
    heapq.heapify(heaps[1])
    best = 0 if start in far[1] else math.inf
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0] < heaps[0][0])
        cost, node = heapq.heappop(heaps[side])
        if node in done[side]:
            continue
        done[side][node] = cost
        for _, more, other in steps[side](turns, node):
            if cost + more < far[side].get(other, math.inf):
                far[side][other] = cost + more
                heapq.heappush(heaps[side], (cost + more, other))
                best = min(best, cost + more + far[1 - side].get(other, math.inf))
    # The cost still to come is known behind the meetings, and before them on the cheapest paths.
    rest = dict.fromkeys(goals, 0) | done[1]
    crossing = [
        node for node, cost in done[0].items()
        if any(cost + more + rest.get(other, math.inf) == best for _, more, other in _steps(turns, node))
    ]
    while crossing:
        node = crossing.pop()
        rest[node] = best - done[0][node]
        for _, more, before in _steps_back(turns, node):
            if before not in rest and done[0].get(before, math.inf) + more == done[0][node]:
                crossing.append(before)
    letters, nodes = [], {start}
    while True:
        onward = [
            (letter, other) for node in nodes for letter, more, other in _steps(turns, node)
            if rest.get(other, math.inf) + more == rest[node]
        ]
        if not onward:
            return int(best), "".join(letters)
        letters.append(min(onward)[0])
        nodes = {other for letter, other in onward if letter == letters[-1]}


class Conversation:
    """One conversation as it streams by: its faults, its edits and their cost."""

    def __init__(self):
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.distinct_turns = 0
        self.first_turn = self.last_turn = self.last_initial = None
        self.state, self.open, self.seen = NOTHING, [], set()

    def _fault(self, role: str, text: str) -> str:
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        repeated = key in self.seen
        self.seen.add(key)
        body = text.strip(SPACE)
        return "blank" if not body else "duplicate" if repeated else "" if body[-1] in ".!?" else "truncated"

    def add(self, turn: int | None, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        """Take the next turn; gives the edits that are settled, as (letter, role, text)."""
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.distinct_turns = turn, self.distinct_turns + 1
        initial, fault = role[:1], self._fault(role, text)
        if self.last_initial is not None:
            self.illegal += self.last_initial + initial not in ("su", "ua", "au")
        self.last_initial = initial
        if fault:
            self.counts[fault] += 1
        gone = fault in ("blank", "duplicate")
        self.open.append(Turn(initial, fault, role, "" if gone else text))
        if len(self.open) >= PIECE_TURNS:
            last = self.open[-3:]
            if not any(t.fault for t in last) and "".join(t.initial for t in last) in ("uau", "aua"):
                self.open = self.open[:-1]
                yield from self.settle(USER if last[1].initial == "u" else ANSWER)
                self.open = last[2:]

    def settle(self, *ends: int) -> Iterator[tuple[str, str, str]]:
        """The edits of all open turns, such that they end in one of the states."""
        cost, letters = cheapest_edits(self.open, self.state, ends)
        self.cost += cost
        turns = iter(self.open)
        for letter in letters:
            turn = next(turns) if letter != "I" else Turn("", "")
            role = turn.role
            if letter == "K":
                self.state = KEPT[turn.initial, self.state]
            elif letter != "D":
                self.state = _follower(self.state)
                role = ROLES[self.state]
            yield letter, role, turn.text
        self.open = []

    def close(self) -> Iterator[tuple[str, str, str]]:
        return self.settle(NOTHING, ANSWER)

    @property
    def gaps(self) -> int:
        return self.last_turn - self.first_turn + 1 - self.distinct_turns if self.distinct_turns else 0


def _in_order(turns: DataFrame, conv_col: str, expected: DataFrame | None) -> DataFrame:
    """(conv, turn, role, text, there), each conversation in one partition and in order."""
    rows = turns.select(
        turns[conv_col].alias("conv"), turns["turn"].cast("long").alias("turn"),
        F.coalesce(turns["role"], F.lit("")).alias("role"), F.coalesce(turns["text"], F.lit("")).alias("text"),
        F.lit(True).alias("there"),
    )
    if expected is not None:
        nothing = [F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), F.lit(False).alias("there")]
        rows = rows.union(expected.select(expected[conv_col].alias("conv")).distinct().select("conv", *nothing))
    return rows.repartition("conv").sortWithinPartitions("conv", F.asc_nulls_first("turn"), "role", "text")


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Conversation, Iterator[tuple[str, str, str]], bool]]:
    """(id, conversation, edits, whether it ends here), to be read in this order."""
    conv, current = None, None
    for batch in batches:
        for key, turn, role, text, there in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or key != conv:
                if current is not None:
                    yield conv, current, current.close(), True
                conv, current = key, Conversation()
            if there:
                yield conv, current, current.add(turn, role, text), False
    if current is not None:
        yield conv, current, current.close(), True


def repaired_turns(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """The repaired conversations, one row per turn.

    Reads the columns ``conv_col``, ``turn``, ``role`` and ``text``; others are
    ignored.  Gives the conversation's id, ``turn`` counted from 0, ``role``,
    ``text`` and ``edit`` (K, R or I).  Turns with equal numbers are put in order
    of role and text, those without a number first.  Null roles and texts count
    as empty; rows without an id form one conversation.  A conversation that
    loses all its turns has no rows.
    """
    schema = T.StructType([
        T.StructField(conv_col, turns.schema[conv_col].dataType), T.StructField("turn", T.LongType()),
        T.StructField("role", T.StringType()), T.StructField("text", T.StringType()), T.StructField("edit", T.StringType()),
    ])
    types = [f.type for f in _arrow_schema(schema)]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars, at = [], 0, 0

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names)

        for conv, _, edits, ends in _streamed(batches):
            for letter, role, text in edits:
                if letter != "D":
                    rows.append((conv, at, role, text, letter))
                    at, chars = at + 1, chars + len(text)
                if len(rows) >= BATCH_ROWS or chars >= BATCH_CHARS:
                    yield flush()
                    rows, chars = [], 0
            at = 0 if ends else at
        yield flush()

    return _in_order(turns, conv_col, None).mapInArrow(repair, schema)


def repair_report(turns: DataFrame, conv_col: str = "conv_id", expected: DataFrame | None = None) -> DataFrame:
    """Faults, cheapest edits and a digest of the repaired text, one row per conversation.

    Reads the same columns by the same rules as ``repaired_turns``.  ``gaps``
    counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count
    turns by their first fault, ``illegal`` neighbouring turns whose roles don't
    follow each other; ``cost`` and ``audit`` tell the edits, and
    ``repaired_sha256`` is the digest of the repaired turns as role:text lines.
    Conversations that only ``expected`` lists get zeros and no edits.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = T.StructType([
        T.StructField(conv_col, turns.schema[conv_col].dataType), *(T.StructField(name, T.LongType()) for name in counts),
        T.StructField("audit", T.StringType()), T.StructField("repaired_sha256", T.StringType()),
    ])
    types = [f.type for f in _arrow_schema(schema)]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, audit, digest, mark = [], [], hashlib.sha256(), ""

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=schema.names)

        for conv, found, edits, ends in _streamed(batches):
            for letter, role, text in edits:
                audit.append(letter)
                if letter != "D":
                    digest.update(f"{mark}{role}:{text}".encode())
                    mark = "\n"
            if ends:
                rows.append((conv, found.gaps, *found.counts.values(), found.illegal, found.cost, "".join(audit), digest.hexdigest()))
                audit, digest, mark = [], hashlib.sha256(), ""
            if len(rows) >= BATCH_ROWS:
                yield flush()
                rows = []
        yield flush()

    return _in_order(turns, conv_col, expected).mapInArrow(report, schema)


def _arrow_schema(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)
