"""Mixing sources to target weights by proportionate fair scheduling.

Time is counted in slots of one block each.  A source of weight w must have
had at least floor(w t) and at most ceil(w t) blocks after t slots: its block
j is released at floor(j / w) and due at ceil((j + 1) / w).  Serving the
released block of earliest deadline keeps every source within one block of its
share.  Weights are whole parts of a period, after which the pattern repeats,
so one period's schedule places every block of any corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartvec.llm.common import number_rows, small_table


def parts_of_period(weights: dict, period: int) -> dict:
    """Whole parts that sum to ``period``, by largest remainder, at least one for each source."""
    if len(weights) > period:
        raise ValueError("the period must hold at least one slot for each source")
    total, spare = sum(weights.values()), period - len(weights)
    exact = {s: spare * w / total for s, w in weights.items()}
    parts = {s: 1 + int(x) for s, x in exact.items()}
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], str(s)))[: period - sum(parts.values())]:
        parts[s] += 1
    return parts


def schedule(parts: dict) -> list[tuple]:
    """``(source, block, slot)`` of one period: earliest deadline first among released blocks."""
    period, done, out = sum(parts.values()), dict.fromkeys(parts, 0), []
    for slot in range(period):
        due = [(-(-(done[s] + 1) * period // n), str(s), s) for s, n in parts.items() if done[s] < n and done[s] * period // n <= slot]
        source = min(due, key=lambda x: x[:2])[2]
        out.append((source, done[source], slot))
        done[source] += 1
    return out


def mix_sources(
    docs: DataFrame, weights: dict | None = None, source_col: str = "source", id_col: str = "doc_id", block_rows: int = 16, period: int = 1000, power: float = 0.5
) -> DataFrame:
    """``docs`` with ``_slot`` and ``_offset`` (long): reading in their order mixes the sources.

    ``weights`` gives each source's share of the blocks; by default it is the
    source's row count to the given power, which lifts small sources.  Every
    row is placed once; ``docs`` is read more than once.  Where a source has run dry its slots stay empty and
    the others keep their proportions.  A null source is a source of its own,
    and a source without a given weight gets the smallest one.  The number of
    sources is bounded by ``period``.
    """
    named = docs.withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("null")))
    named = named.withColumn("_order", F.struct(F.xxhash64(F.col(id_col)), F.xxhash64(*docs.columns)))
    counts = {r["_source"]: r["count"] for r in named.groupBy("_source").count().limit(period + 1).collect()}
    if not counts:
        return docs.withColumn("_slot", F.lit(None).cast("long")).withColumn("_offset", F.lit(None).cast("long"))
    if weights is None:
        weights = {s: n**power for s, n in counts.items()}
    else:
        given = {"null" if s is None else f"={s}": w for s, w in weights.items()}
        weights = {s: given.get(s, min(given.values())) for s in counts}
    parts = parts_of_period(weights, period)
    slots = small_table(docs.sparkSession, [(s, b, t, parts[s]) for s, b, t in schedule(parts)], "_of string, _in_period long, _at long, _parts long")
    per_source = slots.select("_of", "_parts").distinct().withColumnRenamed("_of", "_named")
    rows = number_rows(named, "_source", "_order", "_number")
    rows = rows.join(F.broadcast(per_source), F.col("_source") == F.col("_named"))
    rows = rows.withColumn("_block", F.expr(f"_number div {block_rows}")).withColumn("_turn", F.expr("_block div _parts"))
    rows = rows.join(F.broadcast(slots.drop("_parts")), (F.col("_source") == F.col("_of")) & (F.expr("_block % _parts") == F.col("_in_period")))
    return rows.select(*docs.columns, (F.col("_turn") * period + F.col("_at")).alias("_slot"), (F.col("_number") % block_rows).alias("_offset"))
