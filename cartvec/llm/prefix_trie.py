"""A trie of the beginnings that conversations share.

A node stands for a series of first turns; the conversations that begin with it
are its members.  In a shard of conversations, each pair of position and turn
has a bitmap of the conversations that hold it.  A walk from the root, depth
first, intersects a node's bitmap with those of the next position: every
non-empty result is a child.  Shards find the same nodes independently, and their
counts and lists add up, so conversations that share a beginning may lie in any
number of shards.  Very long conversations are cut into blocks of turns, which
are walked apart.
"""

from __future__ import annotations

from hashlib import md5
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartvec.llm.common import number_in_order, stored

SHARD_CONVERSATIONS = 1024
BLOCK_TURNS = 256
RUN_NODES = 4096
ROOT = "root"
PARTIAL = "node string, parent string, depth bigint, conv_id bigint, n_convs bigint, n_bytes bigint, ends array<bigint>"


def shard_nodes(members: list[dict], first_depth: int, block_turns: int) -> list[tuple]:
    """The nodes below ``first_depth`` that the members of one shard reach within one block of turns.

    Members are ordered by ``conv_id`` and have ``start`` and ``next``, the names of the nodes before and after a full
    block, ``last`` (whether they end in this block), ``contents`` and ``sizes``.
    """
    holding, ending, longer, starts = {}, {}, [0] * (block_turns + 1), {}
    for i, m in enumerate(members):
        bit, n = 1 << i, len(m["contents"])
        starts[m["start"]] = starts.get(m["start"], 0) | bit
        for at, content in enumerate(m["contents"]):
            holding[at, content] = holding.get((at, content), 0) | bit
            longer[at] |= bit
        if m["last"]:
            ending[n] = ending.get(n, 0) | bit

    def ends(bits: int, level: int) -> list[int]:
        bits &= ending.get(level, 0)
        ids = []
        while bits:
            low = bits & -bits
            ids.append(members[low.bit_length() - 1]["conv_id"])
            bits ^= low
        return ids

    nodes = []
    stack = [(bits, 0, start, md5(start.encode())) for start, bits in starts.items()]
    if first_depth == 0:
        nodes += [(ROOT, None, 0, members[0]["conv_id"], len(members), 0, ends(starts[ROOT], 0))]
    while stack:
        bits, level, node, path = stack.pop()
        rest = bits & longer[level]
        while rest:
            first = members[(rest & -rest).bit_length() - 1]
            content = first["contents"][level]
            child = bits & holding[level, content]
            rest &= ~child
            below = path.copy()
            below.update(content.encode())
            name = first["next"] if level + 1 == block_turns else below.hexdigest()
            nodes.append((name, node, first_depth + level + 1, first["conv_id"], child.bit_count(), first["sizes"][level], ends(child, level + 1)))
            stack.append((child, level + 1, name, below))
    return nodes


def _walk(block_turns: int):
    names = [c.split()[0] for c in PARTIAL.split(", ")]
    types = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())]

    def walk(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        members = table.sort_by("conv_id").to_pylist()
        nodes = shard_nodes(members, key[1].as_py() * block_turns, block_turns)
        columns = zip(*nodes) if nodes else [[] for _ in names]
        return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return walk


def _block_names(blocks: DataFrame) -> DataFrame:
    """The names of the nodes before and after each block of conversations that have several.

    A name depends on all turns before it and on nothing else, so every shard gives a node the same one.
    """
    long = stored(blocks.where("block > 0").select(F.col("conv_id").alias("of")).distinct(), "long-conversations")
    code = F.md5(F.concat_ws(":", "block", F.array_join("contents", "")).cast("binary"))
    coded = blocks.join(long, F.col("conv_id") == F.col("of"), "left_semi").select("conv_id", "block", code.alias("code"))
    # Running sums, unlike a chain of hashes, need no array that grows with the conversation.
    ordered = Window.partitionBy("conv_id").orderBy("block")
    half = lambda i: F.sum(F.conv(F.substring("code", i, 15), 16, 10).cast("decimal(20,0)")).over(ordered)
    named = coded.select("conv_id", "block", F.concat_ws("-", half(1), half(16)).alias("next"), F.lead("block").over(ordered).isNull().alias("last"))
    return named.select(F.col("conv_id").alias("of"), F.col("block").alias("at"), F.lag("next").over(ordered).alias("start"), "next", "last")


def _sums_below(values: DataFrame) -> DataFrame:
    """For each (conv_id, depth), the sums of ``leaves`` and ``saved`` from that depth downwards.

    Depths are summed in runs, so that no task sorts all turns of one very long conversation.
    """
    run = F.floor(F.col("depth") / RUN_NODES)
    values = stored(values.groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).withColumn("run", run), "trie-values")
    within = Window.partitionBy("conv_id", "run").orderBy(F.desc("depth"))
    deeper = Window.partitionBy("of").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    runs = values.groupBy(F.col("conv_id").alias("of"), F.col("run").alias("part")).agg(F.sum("leaves").alias("l"), F.sum("saved").alias("s"))
    runs = runs.select("of", "part", F.sum("l").over(deeper).alias("l"), F.sum("s").over(deeper).alias("s")).where("l is not null")
    sums = values.select("conv_id", "depth", "run", F.sum("leaves").over(within).alias("leaves"), F.sum("saved").over(within).alias("saved"))
    joined = sums.join(stored(runs, "trie-runs"), (F.col("conv_id") == F.col("of")) & (F.col("run") == F.col("part")), "left")
    total = lambda own, more: (F.col(own) + F.coalesce(more, F.lit(0))).cast("long")
    return joined.select(F.col("conv_id").alias("of"), F.col("depth").alias("at"), total("leaves", "l").alias("n_leaves"), total("saved", "s").alias("saved_tokens"))


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Leaves and saved bytes of each node's subtree.

    The nodes with one smallest member form a path, which hangs from a node of
    another path.  Each path's total is carried to where it hangs, then on with
    that path's own, until all have reached the root: as many steps as paths
    hang from one another, whatever the length of the conversations.
    """
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"))
    hangs = nodes.where("parent_conv_id != conv_id").select(F.col("conv_id").alias("path"), F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
    hangs = stored(hangs, "trie-paths")
    values, moving = own, own
    while True:
        totals = moving.groupBy(F.col("conv_id").alias("from")).agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        moved = totals.join(hangs, F.col("from") == F.col("path")).groupBy("conv_id", "depth").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
        moving = stored(moved, "trie-totals")
        if moving.isEmpty():
            return _sums_below(values)
        values = values.unionByName(moving)


class Trie(NamedTuple):
    """``nodes``: one row for each; ``ends``: lists of the conversations that end at a node, in ascending ``part``."""

    nodes: DataFrame
    ends: DataFrame


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are taken in order of ``turn``, nulls first, then of role and text; a
    null role or text counts as empty.  Rows with a null ``conv_id`` belong to no conversation
    and are left out.  ``conversations`` (conv_id) may name others, which have no turns; they
    end at the root.  Without any conversation there is no node.  Other columns are not read.

    ``nodes`` has node (its name), conv_id (the smallest member) and depth,
    which together are unique, parent_conv_id, n_convs, n_children, n_leaves,
    and saved_tokens: the UTF-8 bytes that the subtree's nodes save by holding their
    last turn once for all members.  ``ends`` has node, part and ends (ids, ascending).
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), text.alias("text"), content.alias("content"), F.octet_length(text).cast("long").alias("n_bytes"))
    rows = number_in_order(rows, "conv_id", ["turn", "role", "text"], "position", "trie-turns", keep=["content", "n_bytes"])
    block = F.floor(F.col("position") / BLOCK_TURNS).alias("block")
    held = F.sort_array(F.collect_list(F.struct("position", "content", "n_bytes")))
    blocks = rows.groupBy("conv_id", block).agg(held.alias("held")).select("conv_id", "block", F.col("held.content").alias("contents"), F.col("held.n_bytes").alias("sizes"))
    if conversations is not None:
        bare = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(blocks.where("block = 0"), "conv_id", "left_anti")
        empty = bare.select("conv_id", F.lit(0).cast("long").alias("block"), F.array().cast("array<string>").alias("contents"), F.array().cast("array<bigint>").alias("sizes"))
        blocks = blocks.unionByName(empty)
    blocks = stored(blocks, "trie-blocks")
    names = stored(_block_names(blocks), "trie-block-names")
    full = blocks.join(names, (F.col("conv_id") == F.col("of")) & (F.col("block") == F.col("at")), "left")
    # A conversation of exactly one full block has no row there; its last node needs a name all the same.
    only = F.concat_ws("-", *[F.conv(F.substring(F.md5(F.concat_ws(":", "block", F.array_join("contents", "")).cast("binary")), i, 15), 16, 10) for i in (1, 16)])
    full = full.select(
        F.floor(F.col("conv_id") / SHARD_CONVERSATIONS).alias("shard"), "block", "conv_id", "contents", "sizes",
        F.coalesce("start", F.lit(ROOT)).alias("start"), F.coalesce("next", F.when(F.size("contents") == BLOCK_TURNS, only)).alias("next"), F.coalesce("last", F.lit(True)).alias("last"),
    )
    found = stored(full.groupBy("shard", "block").applyInArrow(_walk(BLOCK_TURNS), PARTIAL), "trie-shards")

    merged = found.groupBy("node").agg(F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max("n_bytes").alias("n_bytes"))
    merged = stored(merged, "trie-merged")
    children = stored(merged.groupBy(F.col("parent").alias("above")).agg(F.count("*").alias("n_children")), "trie-children")
    parents = merged.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"))
    linked = merged.join(parents, F.col("parent") == F.col("up"), "left").join(children, F.col("node") == F.col("above"), "left")
    nodes = linked.select("node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_bytes")
    nodes = stored(nodes, "trie-nodes")
    whole = nodes.join(_subtrees(nodes), (F.col("conv_id") == F.col("of")) & (F.col("depth") == F.col("at")))
    ends = found.where(F.size("ends") > 0).select("node", F.element_at("ends", 1).alias("part"), "ends")
    return Trie(whole.drop("of", "at", "n_bytes"), ends)
