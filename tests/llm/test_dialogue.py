"""Conversation repair against every possible edit, and as a whole on small tables.

All conversations here are made up for the tests, faults included.
"""

import hashlib
import itertools
import random
import re

import pytest

from shelfwise.llm import dialogue
from shelfwise.llm.dialogue import Turn, cheapest_edits, repair_report, repaired_turns

WHOLE = re.compile(r"(s?(ua)+)?")


def by_trying_all(turns):
    """Cheapest cost and first letters over all edits of a few turns."""
    inserts = [((2 * len(roles), "I" * len(roles), roles)) for roles in ("", "u", "a", "ua", "au", "uau")]
    per_turn = []
    for turn in turns:
        options = [(3, "D", "")]
        if turn.fault not in ("blank", "duplicate"):
            extra = int(turn.fault == "truncated")
            options += [(extra, "K", turn.initial), (2 + extra, "R", "u"), (2 + extra, "R", "a")]
        per_turn += [inserts, options]
    found = []
    for path in itertools.product(*per_turn, inserts):
        if WHOLE.fullmatch("".join(roles for _, _, roles in path)):
            found.append((sum(cost for cost, _, _ in path), "".join(letters for _, letters, _ in path)))
    return min(found)


@pytest.mark.parametrize("seed", range(40))
def test_edits_match_every_possible_repair(seed):
    rng = random.Random(seed)
    turns = [Turn(rng.choice("suuaa x"), rng.choice(["", "", "", "blank", "truncated"])) for _ in range(seed % 4)]
    assert cheapest_edits(turns) == by_trying_all(turns)


def test_pieces_give_the_repair_of_the_whole(monkeypatch):
    rng = random.Random(7)
    for _ in range(60):
        roles, turns = itertools.cycle(["user", "assistant"]), []
        for n in range(rng.randrange(20, 60)):
            role = next(roles) if rng.random() < 0.8 else rng.choice(["system", "user", "assistant"])
            turns.append((n, role, f"{n}." if rng.random() < 0.8 else rng.choice(["", "1.", f"{n}"])))
        results = []
        for size in (3, 10_000):
            monkeypatch.setattr(dialogue, "PIECE_TURNS", size)
            talk = dialogue.Conversation()
            edits = [e for turn in turns for e in talk.add(*turn)] + list(talk.close())
            results.append((talk.cost, edits))
        assert results[0] == results[1]


def rows(spark, values):
    return spark.createDataFrame(values, "conv_id long, turn long, role string, text string")


def test_report_and_turns(spark):
    table = rows(spark, [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Bye."),
        (2, 0, "assistant", "cut off"), (2, None, "user", "First?"), (3, 0, None, None), (4, 5, "system", "Rules."),
        (None, 1, "user", "Whose?"), (None, 2, "assistant", "Nobody's."),
    ]).selectExpr("*", "1 AS conv", "'x' AS there", "0 AS edit")
    listed = rows(spark, [(1, 0, "", ""), (9, 0, "", ""), (9, 1, "", "")])
    found = {r.conv_id: tuple(r)[1:] for r in repair_report(table, expected=listed).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (2, 0, 1, 0, 1, 5, "KKDKI", sha("user:Hi.\nassistant:Hello!\nuser:Bye.\nassistant:")),
        2: (0, 0, 0, 1, 0, 1, "KK", sha("user:First?\nassistant:cut off")),
        3: (0, 1, 0, 0, 0, 3, "D", sha("")),
        4: (0, 0, 0, 0, 0, 3, "D", sha("")),
        9: (0, 0, 0, 0, 0, 0, "", sha("")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Whose?\nassistant:Nobody's.")),
    }
    turns = sorted((tuple(r) for r in repaired_turns(table).where("conv_id IS NOT NULL").collect()))
    assert turns == [
        (1, 0, "user", "Hi.", "K"), (1, 1, "assistant", "Hello!", "K"), (1, 2, "user", "Bye.", "K"), (1, 3, "assistant", "", "I"),
        (2, 0, "user", "First?", "K"), (2, 1, "assistant", "cut off", "K"),
    ]


def test_long_and_empty_tables(spark):
    assert repair_report(rows(spark, [])).count() == repaired_turns(rows(spark, [])).count() == 0
    text = "word " * 400_000 + "end."
    long = rows(spark, [(1, n, ("user", "assistant")[n % 2], f"{n} {text}") for n in range(4)])
    report = repair_report(long).first()
    assert (report.cost, report.audit) == (0, "KKKK")
    kept = [r.text for r in repaired_turns(long).orderBy("turn").collect()]
    assert kept == [f"{n} {text}" for n in range(4)]
    many = spark.range(5000).selectExpr("1 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat(id, '.') AS text")
    assert repair_report(many.where("turn != 2500")).first().cost == 2
