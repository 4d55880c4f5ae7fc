"""Repairs against every possible series of edits.  All chat turns are made up for the tests."""

import itertools
import random
import re

from cartvec.llm import conversation_repair
from cartvec.llm.conversation_repair import crossings, piece_edits, repair_conversations, summarise

ORDERLY = re.compile("(s?(ua)+)?")
INSERTS = [()] + [tuple(zip("I" * n, roles)) for n in (1, 2) for roles in itertools.product("ua", repeat=n)]


def every_way(turns):
    """The least (cost, audit) of all edits that make ``turns`` orderly."""
    options = []
    for role, fault in turns:
        extra = fault == "t"
        own = [(3, "D", "")]
        if fault not in "bd":
            own += [(extra, "K", role), (2 + extra, "R", "u"), (2 + extra, "R", "a")]
        options.append(own)
    best = None
    for own in itertools.product(*options):
        for added in itertools.product(INSERTS, repeat=len(turns) + 1):
            audit, roles, cost = "", "", sum(c for c, _, _ in own) + 2 * sum(map(len, added))
            if best and cost > best[0]:
                continue
            for i, more in enumerate(added):
                audit += "I" * len(more) + (own[i][1] if i < len(own) else "")
                roles += "".join(r for _, r in more) + (own[i][2] if i < len(own) else "")
            if ORDERLY.fullmatch(roles):
                best = min(best or (cost, audit), (cost, audit))
    return best


def in_pieces(turns, size):
    codes = ["".join(turns[i : i + size]) for i in range(0, len(turns), size)]
    states = crossings([summarise(c) for c in codes])
    return [e for i, c in enumerate(codes) for e in piece_edits(c, states[i], states[i + 1], i == len(codes) - 1)]


def test_edits_are_the_cheapest_of_all_whatever_the_pieces():
    rng = random.Random(2)
    for n in (1, 1, 2, 2, 2, 2, 2, 2, 3, 3, 3, 3):
        turns = [rng.choice("suax") + rng.choice("--tbd") for _ in range(n)]
        edits = in_pieces(turns, 4096)
        audit = "".join(edits)[::2]
        cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[e] for e in audit) + sum(t[1] == "t" and "D" not in e for t, e in zip(turns, edits))
        assert (cost, audit) == every_way(turns), turns
        assert in_pieces(turns, 1) == edits
    long = [rng.choice("sua") + rng.choice("----tbd") for _ in range(500)]
    assert in_pieces(long, 7) == in_pieces(long, 499) == in_pieces(long, 4096)


def test_repaired_turns_and_report(spark, monkeypatch):
    monkeypatch.setattr(conversation_repair, "PIECE_TURNS", 2)
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 3, "user", "Hello?"), (1, 4, "assistant", "I was going to"),
        (2, None, "assistant", " \t"), (2, 5, None, None),
        (3, 2, "user", "Why?"), (3, 2, "user", "Why?"), (3, 2, "user", "Why?"),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "You!\n"),
    ]
    turns = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id long, turn long, role string, text string, position int, fault string")
    repaired = repair_conversations(turns)
    report = {r.conv_id: tuple(r)[1:] for r in repaired.report.collect()}
    assert report == {
        1: (1, 0, 1, 1, 1, 4, "KKDK"),
        2: (0, 2, 0, 0, 1, 6, "DD"),
        3: (0, 0, 2, 0, 2, 8, "KDDI"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    kept = [(r.conv_id, r.role, r.text) for r in repaired.turns.where("edit != 'D'").orderBy("conv_id", "position", "step").collect()]
    assert kept == [
        (None, "user", "Who?"), (None, "assistant", "You!\n"),
        (1, "system", "Be brief."), (1, "user", "Hello?"), (1, "assistant", "I was going to"),
        (3, "user", "Why?"), (3, "assistant", ""),
    ]
    empty = repair_conversations(turns.limit(0))
    assert empty.turns.count() == empty.report.count() == 0


def test_a_conversation_of_many_turns_is_repaired_in_several_tasks(spark):
    rows = spark.range(20_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat('Turn ', id, '.') text")
    repaired = repair_conversations(rows.where("turn != 9999"))
    report = repaired.report.first()
    assert (report.gaps, report.illegal, report.cost) == (1, 1, 2)
    assert report.audit == "K" * 9999 + "I" + "K" * 10000
    assert repaired.turns.count() == 20_000
