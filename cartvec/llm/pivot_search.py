"""Approximate nearest neighbours with a permutation index.

Every vector is described by the order of its nearest pivots and posted in the
inverted files of the first of them.  A query visits the files of its own
nearest pivots, ranks their vectors by the footrule distance between the
orders, and measures the true distance of the best ones.  The vectors lie in
blocks with inverted files of their own, so each vector is shuffled once for
every block of queries.  Pivots are a bounded sample of
the vectors; all vectors are indexed.  Equal vectors are indexed once, with as
many of their ids as a result can hold.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartvec.llm.common import prepare_python, stored


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor empty nor zero and all its components are finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The numbers of each vector's ``length`` nearest pivots, nearest first."""
    d = (pivots**2).sum(1)[None, :] - 2.0 * vectors @ pivots.T
    return np.argsort(d, axis=1, kind="stable")[:, :length].astype(np.int32)


def footrule(query: np.ndarray, orders: np.ndarray, pivots: int) -> np.ndarray:
    """Footrule distances of one order to many; a pivot missing from an order has its length as place."""
    length = orders.shape[1]
    places = np.full(pivots, length, dtype=np.int32)
    places[query] = np.arange(length)
    at = places[orders]
    moved = np.abs(at - np.arange(length)[None, :]).sum(1)
    # Pivots of the query that the other order lacks.
    return moved + (length - np.arange(length)).sum() - np.where(at < length, length - at, 0).sum(1)


def distinct_vectors(table: DataFrame, most: int) -> DataFrame:
    """``(id, ids, v)``: each vector of ``table (id, v)`` once, with its ``most`` smallest ids and the first of them."""
    hashed = table.withColumn("_hash", F.xxhash64("v"))
    # Spark applies this limit before the shuffle too, so a very common vector stays small.
    place = F.dense_rank().over(Window.partitionBy("_hash", "v").orderBy("id"))
    few = hashed.withColumn("_place", place).where(F.col("_place") <= most)
    return few.groupBy("_hash", "v").agg(F.sort_array(F.collect_set("id")).alias("ids")).select(F.col("ids")[0].alias("id"), "ids", "v")


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding",
    pivots: int = 64, length: int = 64, posted: int = 12, candidates: int = 2_000, block_rows: int = 50_000, query_rows: int = 5_000,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest vectors other than its own id.

    The score is the Euclidean distance in double precision; ties go to the
    smaller id.  Unusable vectors, those without an id and those of a length
    unlike the pivots' take no part.  Repeated ids count once, with their
    nearest vector.  Fewer than ``k`` rows come back only for fewer candidates
    in the files visited.
    """
    spark = vectors.sparkSession
    prepare_python(spark)
    clean = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).where(usable(F.col("v")) & F.col("id").isNotNull())
    table, asked = stored(distinct_vectors(clean(vectors), k + 1), "distinct-vectors"), clean(queries)
    sample = [r["v"] for r in table.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()]
    if not sample:
        return table.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    dim = len(sample[0])
    centres = np.array([v for v in sample if len(v) == dim])
    count, length = len(centres), min(length, len(centres))

    table, asked = table.where(F.size("v") == dim), asked.where(F.size("v") == dim)
    parts, turns = -(-table.count() // block_rows), max(1, -(-asked.count() // query_rows))
    own = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    blocks = table.withColumn("part", own(parts)).withColumn("turn", every(turns)).groupBy("part", "turn")
    asking = asked.withColumn("turn", own(turns)).withColumn("part", every(parts)).groupBy("part", "turn")

    def search(block: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
        if len(block) and len(queries):
            ids, sizes = np.concatenate(block["ids"].to_list()), block["ids"].map(len).to_numpy()
            starts, vs = np.cumsum(sizes) - sizes, np.stack(block["v"].to_list()).astype(np.float64)
            qs = np.stack(queries["v"].to_list()).astype(np.float64)
            orders, wanted = pivot_orders(vs, centres, length), pivot_orders(qs, centres, length)
            files = [np.flatnonzero((orders[:, :posted] == p).any(axis=1)) for p in range(count)]
            for q, v, order in zip(queries["id"], qs, wanted):
                seen = np.zeros(len(vs), dtype=bool)
                for p in order[:posted]:
                    seen[files[p]] = True
                at = np.flatnonzero(seen)
                if len(at) > candidates:
                    moved = footrule(order, orders[at], count)
                    at = at[moved <= np.partition(moved, candidates - 1)[candidates - 1]]
                d = np.sqrt(((vs[at] - v) ** 2).sum(axis=1))
                # One row for each id of the vectors measured.
                n = sizes[at]
                found, d = ids[np.repeat(starts[at] - np.cumsum(n) + n, n) + np.arange(n.sum())], np.repeat(d, n)
                found, d = found[found != q], d[found != q]
                top = np.lexsort((found, d))
                top = top[np.sort(np.unique(found[top], return_index=True)[1])[:k]]
                out.append(pd.DataFrame({"query_id": q, "vec_id": found[top], "score": d[top]}))
        return pd.concat(out[1:] or out)

    found = blocks.cogroup(asking).applyInPandas(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
