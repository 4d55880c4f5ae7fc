"""Tries against a plain dictionary of all beginnings.  All chat turns are made up for the tests."""

import random

import pytest

from cartvec.llm import prefix_trie as trie_module
from cartvec.llm.prefix_trie import prefix_trie


def by_hand(talks):
    """{(smallest member, depth): (parent's, members, children, leaves, saved bytes, ends)}"""
    members = {}
    for c, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {p: [q for q in members if len(q) == len(p) + 1 and q[:-1] == p] for p in members}

    def subtree(p):
        below = [subtree(q) for q in children[p]]
        own = (len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0
        return (sum(b[0] for b in below) or 1, own + sum(b[1] for b in below))

    return {
        (min(m), len(p)): (min(members[p[:-1]]) if p else None, len(m), len(children[p]), *subtree(p), sorted(c for c in m if len(talks[c]) == len(p)))
        for p, m in members.items()
    }


def by_spark(trie):
    ends = {}
    for r in trie.ends.orderBy("part").collect():
        ends.setdefault(r.node, []).extend(r.ends)
    return {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, ends.get(r.node, [])) for r in trie.nodes.collect()}


@pytest.mark.parametrize("shard, block, run", [(1024, 256, 4096), (7, 3, 2)])
def test_nodes_equal_a_plain_dictionary(spark, monkeypatch, shard, block, run):
    monkeypatch.setattr(trie_module, "SHARD_CONVERSATIONS", shard)
    monkeypatch.setattr(trie_module, "BLOCK_TURNS", block)
    monkeypatch.setattr(trie_module, "RUN_NODES", run)
    rng = random.Random(4)
    talks = {c - 20: [(rng.choice(["user", "assistant"]), rng.choice(["Yes.", "Où?"])) for _ in range(rng.randrange(7))] for c in range(80)}
    talks |= {200: [("", "")] * 12, 201: [("", "")] * 12, 202: [("", "")] * 9, 5000: []}
    rows = [(c, i or None, r or None, t or None, "x", 0) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "Lost?", "x", 0)], "conv_id long, turn long, role string, text string, node string, position int")
    ids = spark.createDataFrame([(c,) for c in talks] * 2, "conv_id long")
    assert by_spark(prefix_trie(turns, ids)) == by_hand(talks)


def test_no_conversations_make_no_nodes(spark):
    empty = prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert empty.nodes.count() == empty.ends.count() == 0
