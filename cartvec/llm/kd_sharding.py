"""Shards of near equal bytes from a k-d tree over text metadata.

A node is split along its widest dimension at a weighted quantile, the median
where both halves get as many shards.  All nodes of a level are split together
by narrowing histograms, so the cluster scans the metadata and only counts
reach the driver.  Rows at one coordinate are told apart by their text's hash
and then by their own, so equal texts share a shard unless they outweigh it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartvec.llm.common import number_rows, stored, utf8_bytes

LEVEL_BITS, TEXT_BITS, ROW_BITS, STEP_BITS = 10, 28, 24, 12
POSITION_BITS = LEVEL_BITS + TEXT_BITS + ROW_BITS


def text_dimensions(text: Column) -> list[Column]:
    """Metadata of a text on scales from 0 to 1: its length, bytes per character and share of spaces."""
    chars = F.coalesce(F.length(text), F.lit(0))
    spaces = chars - F.coalesce(F.length(F.replace(text, F.lit(" "), F.lit(""))), F.lit(0))
    return [F.least(F.log2(chars + 1.0) / 24, F.lit(1.0)), (utf8_bytes(text) / F.greatest(chars, F.lit(1)) - 1) / 3, spaces / F.greatest(chars, F.lit(1))]


def _case(nodes: dict[int, object], default) -> Column:
    """A value looked up by the row's node; nodes are at most as many as shards."""
    entries = [F.lit(x) for pair in nodes.items() for x in pair]
    return F.coalesce(F.element_at(F.create_map(*entries), F.col("node")), F.lit(default)) if entries else F.lit(default)


def _cuts(rows: DataFrame, wanted: dict[int, float], tolerance: float) -> dict[int, int]:
    """For each node the position below which ``wanted`` of its bytes lie, within ``tolerance`` or one row."""
    low, below, open_nodes = dict.fromkeys(wanted, 0), dict.fromkeys(wanted, 0), set(wanted)
    bits = POSITION_BITS
    while open_nodes and bits:
        step = min(STEP_BITS, bits)
        bits -= step
        base = _case({n: low[n] for n in open_nodes}, 0)
        bin_of = F.shiftright(F.col("position") - base, bits)
        inside = rows.where(F.col("node").isin(*open_nodes)).select("node", "size", bin_of.alias("bin")).where((F.col("bin") >= 0) & (F.col("bin") < 2**step))
        counts: dict[int, list] = {}
        for r in inside.groupBy("node", "bin").agg(F.sum("size").alias("w")).collect():
            counts.setdefault(r["node"], []).append((r["bin"], r["w"]))
        for node in list(open_nodes):
            for at, weight in sorted(counts.get(node, [])):
                if below[node] + weight > wanted[node]:
                    low[node] += at << bits
                    if weight <= tolerance or not bits:
                        upper = below[node] + weight - wanted[node] < wanted[node] - below[node]
                        low[node] += (1 << bits) if upper else 0
                        open_nodes.discard(node)
                    break
                below[node] += weight
            else:
                low[node] += 1 << (bits + step)
                open_nodes.discard(node)
    return low


def shard_by_bytes(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every row of ``docs``.

    Give the number of ``shards``, or the ``target_bytes`` that sets it.  A
    row's size is its text's UTF-8 bytes (none for a null) plus ``overhead``.
    Slots count each shard's rows from 0 without gaps.  Repeated ids and rows
    are rows of their own, and an empty table gives an empty result.
    """
    text = F.col(text_col)
    known = F.coalesce(text, F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (utf8_bytes(text) + overhead).alias("size"),
        F.crc32(F.encode(known, "UTF-8")).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(known), 64 - TEXT_BITS).alias("text_part"),
        F.array(*text_dimensions(text)).alias("at"),
        F.struct(F.xxhash64(id_col), F.monotonically_increasing_id()).alias("row"),
    )
    rows = stored(rows, "metadata")
    total = rows.agg(F.sum("size")).first()[0] or 0
    if shards is None:
        shards = max(1, -(-total // target_bytes))
    tolerance = total / shards / 500
    # A node is named by its first shard and holds the shards up to the next name.
    widths, node = {0: shards}, F.lit(0)
    rows = rows.withColumn("node", node)
    dims = 3
    while total and max(widths.values()) > 1:
        splitting = {n: w for n, w in widths.items() if w > 1}
        spread = [x for i in range(dims) for x in (F.min(F.col("at")[i]), F.max(F.col("at")[i]), F.stddev_pop(F.col("at")[i]))]
        stats = {r[0]: r[1:] for r in rows.where(F.col("node").isin(*splitting)).groupBy("node").agg(F.sum("size"), *spread).collect()}
        axis, low, scale, wanted = {}, {}, {}, {}
        for n, s in stats.items():
            axis[n] = max(range(dims), key=lambda i: s[3 * i + 3])
            low[n] = float(s[3 * axis[n] + 1])
            scale[n] = (2**LEVEL_BITS - 1) / max(float(s[3 * axis[n] + 2]) - low[n], 1e-9)
            wanted[n] = s[0] * (splitting[n] // 2) / splitting[n]
        level = F.floor((F.element_at("at", _case(axis, 0) + 1) - _case(low, 0.0)) * _case(scale, 0.0))
        row_part = F.shiftrightunsigned(F.xxhash64("row"), 64 - ROW_BITS)
        position = F.shiftleft(F.shiftleft(level, TEXT_BITS) + F.col("text_part"), ROW_BITS) + row_part
        placed = rows.withColumn("position", position)
        cuts = _cuts(placed, wanted, tolerance)
        right = {n: n + splitting[n] // 2 for n in splitting}
        moved = F.when(F.col("position") >= _case(cuts, 2**63 - 1), _case(right, 0)).otherwise(F.col("node"))
        rows = stored(placed.withColumn("node", F.when(F.col("node").isin(*splitting), moved).otherwise(F.col("node"))).drop("position"), "level")
        widths = {n: w for n, w in widths.items() if w == 1} | {n: w // 2 for n, w in splitting.items()} | {right[n]: w - w // 2 for n, w in splitting.items()}
    named = rows.select("doc_id", "size", "text_crc32", F.col("node").alias("shard"), "row")
    return number_rows(named, "shard", "row", "slot").drop("row")
