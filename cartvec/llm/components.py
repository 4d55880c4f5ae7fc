"""Connected components of a graph given as edges, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartvec.llm.common import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _stars(pairs: DataFrame, upwards: bool) -> DataFrame:
    """Point each node's neighbours (the larger ones if ``upwards``, else all) at the smallest node around it."""
    pairs = stored(pairs, "star-pairs")
    least = stored(pairs.groupBy("u").agg(F.min("v").alias("least")).select(F.col("u").alias("at"), F.least("at", "least").alias("least")), "star-least")
    joined = pairs.join(least, F.col("u") == F.col("at"))
    moved = joined.select(F.col("v").alias("u"), F.col("least").alias("v"))
    if upwards:
        moved = joined.where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    else:
        moved = moved.unionByName(least.select(F.col("at").alias("u"), F.col("least").alias("v")))
    return moved.where("u != v").distinct()


def components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with an edge to another; the component is its smallest node.

    Edges may repeat, point either way, join a node to itself, or hold a null
    (both of the latter are ignored).  Each turn is written to the shared
    checkpoint folder.  Neighbours of a node with very many edges are never
    gathered: only the minimum over them is, which combines before the shuffle.
    """
    e = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    e = stored(e, "edges")
    state = _state(e)
    while state[0]:
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _stars(both, upwards=True)
        e = stored(_stars(large, upwards=False), "edges")
        previous, state = state, _state(e)
        if state == previous:
            break
    return e.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(e.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
