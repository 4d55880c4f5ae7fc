"""Conversations repaired to an orderly exchange with the fewest edits.

A conversation is orderly if an optional system turn is followed by pairs of a
user's and an assistant's turn, or if it is empty.  Blank and repeated turns
are deleted; any turn may be deleted or given another role, and empty turns
may be inserted, each at a cost.

The cheapest edits are found by Hirschberg's division.  After any turn the
repaired conversation is in one of four states.  A vector of costs for each
state, forward from the start and backward from the end, meets in the middle;
the best crossing there splits the conversation into two smaller problems, so
memory stays linear in the number of turns.  Very long conversations are first cut
into pieces, which separate tasks summarise as costs from state to state.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartvec.llm.common import number_in_order, stored

PIECE_TURNS = 4096
START, SYSTEM, USER, PAIR = range(4)
STATES = (START, SYSTEM, USER, PAIR)
FOLLOWS = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", PAIR): USER, ("a", USER): PAIR}
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
NEVER = 1 << 60
BLANK = r"^[\x20\x09-\x0D]*\z"
CUT_SHORT = r"[^\x20\x09-\x0D.!?][\x20\x09-\x0D]*\z"

# What a conversation that ends in each state still needs: its cost and edits.
ENDINGS = {START: (0, ""), SYSTEM: (2 * INSERT, "IuIa"), USER: (INSERT, "Ia"), PAIR: (0, "")}


def _next_role(state: int) -> str:
    return "a" if state == USER else "u"


@lru_cache(maxsize=None)
def _moves(turn: str) -> tuple[tuple[int, int, int, str, str], ...]:
    """The cheapest way past one turn from each state to each other: (from, to, cost, audit, edits).

    ``turn`` is the initial of its role and of its fault (``-`` for none).  The
    audit lists the initials of the edits; ``edits`` has each with the initial
    of the role that it leaves (``-`` if deleted).
    """
    role, fault = turn
    best = {}
    for begin in STATES:
        state, cost, inserted = begin, 0, ""
        for _ in range(3):
            ways = [(state, DELETE, "D-")]
            if fault not in "bd":
                extra = TRUNCATED if fault == "t" else 0
                new = _next_role(state)
                ways.append((FOLLOWS[new, state], REROLE + extra, f"R{new}"))
                if (role, state) in FOLLOWS:
                    ways.append((FOLLOWS[role, state], extra, f"K{role}"))
            for end, price, edit in ways:
                edits = inserted + edit
                way = (cost + price, edits[::2], edits)
                best[begin, end] = min(best.get((begin, end), way), way)
            new = _next_role(state)
            state, cost, inserted = FOLLOWS[new, state], cost + INSERT, f"{inserted}I{new}"
    return tuple((begin, end, *way) for (begin, end), way in best.items())


def _turns(codes: str) -> list[str]:
    return [codes[i : i + 2] for i in range(0, len(codes), 2)]


def forward(turns: list[str], begin: int) -> tuple[list[int], list[int]]:
    """The least cost of reaching each state from ``begin``, and the order of the audits that do so.

    Audits that end in different states differ within the turns read so far, and none
    is the beginning of another, so their order never depends on what follows.
    """
    costs, ranks = [NEVER] * 4, [0] * 4
    costs[begin] = 0
    for turn in turns:
        reached = {}
        for a, b, cost, audit, _ in _moves(turn):
            if costs[a] < NEVER:
                way = (costs[a] + cost, ranks[a], audit)
                if b not in reached or way < reached[b]:
                    reached[b] = way
        costs, ranks = [NEVER] * 4, [0] * 4
        for rank, b in enumerate(sorted(reached, key=lambda b: reached[b][1:])):
            costs[b], ranks[b] = reached[b][0], rank
    return costs, ranks


def backward(turns: list[str], costs: list[int]) -> list[int]:
    """The least cost from each state to the end, given the costs after the last of ``turns``."""
    for turn in reversed(turns):
        before = [NEVER] * 4
        for a, b, cost, _, _ in _moves(turn):
            before[a] = min(before[a], cost + costs[b])
        costs = before
    return costs


def _crossing(costs: list[int], ranks: list[int], after: list[int]) -> int:
    """The state in which the cheapest way crosses; among several the one with the least audit."""
    return min(STATES, key=lambda s: (costs[s] + after[s], ranks[s]))


def edits_between(turns: list[str], begin: int, end: int) -> list[str]:
    """The cheapest edits of each turn on the way from one state to another."""
    if len(turns) == 1:
        return [edits for a, b, _, _, edits in _moves(turns[0]) if (a, b) == (begin, end)]
    half = len(turns) // 2
    target = [NEVER] * 4
    target[end] = 0
    middle = _crossing(*forward(turns[:half], begin), backward(turns[half:], target))
    return edits_between(turns[:half], begin, middle) + edits_between(turns[half:], middle, end)


def summarise(codes: str) -> list[int]:
    """A piece's costs from each state to each other, then the order of their audits: 32 numbers."""
    ways = [forward(_turns(codes), begin) for begin in STATES]
    return [c for costs, _ in ways for c in costs] + [r for _, ranks in ways for r in ranks]


def crossings(summaries: list[list[int]]) -> list[int]:
    """The states between the pieces of one conversation, from its start to its end."""
    after = [[ENDINGS[s][0] for s in STATES]]
    for piece in reversed(summaries):
        after.append([min(piece[4 * a + b] + after[-1][b] for b in STATES) for a in STATES])
    after.reverse()
    states = [START]
    for piece, rest in zip(summaries, after[1:]):
        at = 4 * states[-1]
        states.append(_crossing(piece[at : at + 4], piece[16 + at : 20 + at], rest))
    return states


def piece_edits(codes: str, begin: int, end: int, last: bool) -> list[str]:
    """The edits of each turn of a piece; those that complete the conversation follow its last turn's."""
    edits = edits_between(_turns(codes), begin, end)
    if last:
        edits[-1] += ENDINGS[end][1]
    return edits


class Repair(NamedTuple):
    """``turns``: the repaired turns and the deleted ones; ``report``: one row for each conversation."""

    turns: DataFrame
    report: DataFrame


def _fault(text: Column, repeated: Column) -> Column:
    return F.when(text.rlike(BLANK), "b").when(repeated, "d").when(text.rlike(CUT_SHORT), "t").otherwise("-")


def repair_conversations(turns: DataFrame) -> Repair:
    """Repair the conversations of ``turns`` (conv_id, turn, role, text).

    Turns are taken in order of ``turn``, nulls first, then of role and text.  A
    null role or text counts as empty, and a null ``conv_id`` as one more
    conversation.  Other columns are not read.

    ``turns`` has a row for each edit: conv_id, position and step (its order),
    turn (null if inserted), edit (K keep, R give another role, D delete, I
    insert), fault (b blank, d duplicate, t truncated, - none), role and text.
    ``report`` has conv_id, gaps in the numbering, the number of blank,
    duplicate and truncated turns and of neighbours with an illegal order of
    roles, the cost, and the audit, which is the edits' letters in order.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.sha2(F.concat_ws("\0", role, text).cast("binary"), 256).alias("content"))
    rows = rows.withColumn("fault", _fault(F.col("text"), F.lit(False)))
    rows = number_in_order(rows, "conv_id", ["turn", "role", "text"], "position", "ordered-turns")

    brief = rows.select("conv_id", "turn", "position", F.rpad(F.substring("role", 1, 1), 1, "-").alias("initial"), "fault", "content")
    repeated = brief.groupBy(F.col("conv_id").alias("of"), F.col("content").alias("same")).agg(F.min("position").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    joined = brief.join(stored(repeated, "repeated-turns"), F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("content") == F.col("same")), "left")
    fault = F.when((F.col("position") > F.col("first")) & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))
    piece = F.floor(F.col("position") / PIECE_TURNS)
    codes = joined.select("conv_id", "turn", "position", piece.alias("piece"), F.concat("initial", fault).alias("code"))
    codes = codes.groupBy("conv_id", "piece").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "code"))), lambda c: c["code"]), "").alias("codes"))
    pieces = stored(codes.withColumn("summary", F.udf(summarise, "array<bigint>", useArrow=True)("codes")), "conversation-pieces")

    along = pieces.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("piece", "summary", F.left("codes", F.lit(1)).alias("first"), F.substring("codes", -2, 1).alias("last")))).alias("p"))
    along = along.withColumn("states", F.udf(crossings, "array<int>", useArrow=True)(F.transform("p", lambda p: p["summary"])))
    joints = F.zip_with("p", F.slice("p", F.lit(2), F.size("p")), lambda a, b: F.concat(a["last"], b["first"]))
    each = F.transform("p", lambda p, i: F.struct(p["piece"].alias("part"), F.get("states", i).alias("begin"), F.get("states", i + 1).alias("end"), (i == F.size("p") - 1).alias("last"), F.when(i > 0, F.get(joints, i - 1)).alias("joint")))
    ways = along.select(F.col("conv_id").alias("of"), F.explode(each).alias("w")).select("of", "w.*")
    solved = pieces.join(ways, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("part")))
    solved = solved.withColumn("edits", F.udf(piece_edits, "array<string>", useArrow=True)("codes", "begin", "end", "last"))
    solved = stored(solved.select("conv_id", "piece", "codes", "joint", "edits"), "conversation-edits")
    return Repair(_edited_turns(rows, solved), _report(brief, solved))


def _edited_turns(rows: DataFrame, solved: DataFrame) -> DataFrame:
    at = solved.select(F.col("conv_id").alias("of"), F.col("piece").alias("part"), "codes", "edits")
    rows = rows.join(at, F.col("conv_id").eqNullSafe(F.col("of")) & (F.floor(F.col("position") / PIECE_TURNS) == F.col("part")))
    place = (F.col("position") % PIECE_TURNS).cast("int")
    edits = F.regexp_extract_all(F.get("edits", place), F.lit("..?"), F.lit(0))
    rows = rows.select("conv_id", "position", "turn", "role", "text", F.substr("codes", 2 * place + 2, F.lit(1)).alias("fault"), F.posexplode(edits).alias("step", "e"))
    edit, new = F.left("e", F.lit(1)), F.when(F.substring("e", 2, 1) == "u", "user").otherwise("assistant")
    own = edit != "I"
    return rows.select(
        "conv_id",
        "position",
        "step",
        F.when(own, F.col("turn")).alias("turn"),
        edit.alias("edit"),
        F.when(own, F.col("fault")).alias("fault"),
        F.when(edit.isin("K", "D"), F.col("role")).otherwise(new).alias("role"),
        F.when(own, F.col("text")).otherwise("").alias("text"),
    )


def _report(brief: DataFrame, solved: DataFrame) -> DataFrame:
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    gaps = brief.groupBy(F.col("conv_id").alias("of")).agg(gaps.cast("long").alias("gaps"))
    places = F.sequence(F.lit(0), F.size("edits") - 1)
    turn = lambda i: F.substr("codes", 2 * i + 1, F.lit(2))
    faults = F.regexp_replace("codes", "(?s).(.)", "$1")
    initials = F.regexp_replace("codes", "(?s)(.).", "$1")
    count = lambda text, letter: F.length(text) - F.length(F.replace(text, F.lit(letter)))
    legal = lambda pair: pair.isin("su", "ua", "au")
    inside = F.size(F.filter(places, lambda i: (i > 0) & ~legal(F.substr(initials, i, F.lit(2)))))
    audit = F.regexp_replace(F.array_join("edits", ""), "(?s)(.).", "$1")
    # A truncated turn that stays costs extra.
    left = F.size(F.filter(places, lambda i: turn(i).endswith("t") & ~F.get("edits", i).contains("D-")))
    cost = REROLE * count(audit, "R") + DELETE * count(audit, "D") + INSERT * count(audit, "I") + TRUNCATED * left
    parts = solved.select(
        "conv_id", "piece", audit.alias("audit"), cost.alias("cost"),
        count(faults, "b").alias("blank"), count(faults, "d").alias("duplicate"), count(faults, "t").alias("truncated"),
        (inside + F.when(~legal(F.col("joint")), 1).otherwise(0)).alias("illegal"),
    )
    sums = [F.sum(c).cast("long").alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")]
    whole = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("piece", "audit"))), lambda p: p["audit"]), "")
    totals = parts.groupBy("conv_id").agg(*sums, whole.alias("audit"))
    return totals.join(gaps, F.col("conv_id").eqNullSafe(F.col("of"))).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
