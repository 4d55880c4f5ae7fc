"""Near-duplicate texts: bottom-k sketches from one hash function, confirmed on the full shingle sets.

A text's set holds the hashes of its runs of five words.  Its sketch is the
set's ``k`` smallest hashes.  Two sets that are at least 75% alike share most of
their sketches, so they also meet among each one's rarest values: only these
enter the inverted lists, and a line that very many texts hold brings none of
them together.

Texts of a list are first compared with its hub, the member whose values are
the most common, which in a group of edited copies is the one nearest to all.
Only those left in different components are compared with each other.
Sketches of a pair's union rule out unlike pairs, and the full sets decide.

Both the lists and the filter take half of a union's 64 smallest hashes to be
shared.  Of pairs that are exactly 75% alike, six in a million fall short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartvec.llm.common import Memo, prepare_python, stored
from cartvec.llm.components import components

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], dtype=np.uint64)


def shingle_hashes(text: str | None, hashes: dict, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``width`` words.

    Words lie between ASCII white space, with A-Z lower-cased.  A text of
    fewer words gives one hash for its whole sequence; one without words, none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, dtype=np.int64)
    if len(words) < width:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], dtype=np.uint64).view(np.int64)
    h = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    n = len(words) - width + 1
    out = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        out += h[i : i + n] * _MIX[i % 5] + np.uint64(i)
        out ^= out >> np.uint64(29)
    return np.unique(out.view(np.int64))


def _summary(text: str | Column, width: int, k: int) -> Column:
    @F.pandas_udf("n long, set_key binary, sketch array<long>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = Memo(xxhash.xxh3_64_intdigest)
        for texts in batches:
            rows = [(len(s), xxhash.xxh3_128_digest(s.tobytes()), s[:k].copy()) for s in (shingle_hashes(t, hashes, width) for t in texts)]
            yield pd.DataFrame(rows, columns=["n", "set_key", "sketch"])

    return run(text)


def _full_sets(text: str | Column, width: int) -> Column:
    @F.pandas_udf("array<long>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = Memo(xxhash.xxh3_64_intdigest)
        for texts in batches:
            yield pd.Series([shingle_hashes(t, hashes, width) for t in texts])

    return run(text)


def _with_sides(pairs: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``table``'s columns for both members of each pair, with the suffixes _a and _b."""
    for side in "ab":
        pairs = pairs.join(table.select(F.col("set_key").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def _confirm(pairs: DataFrame, rows: DataFrame, sketches: DataFrame, width: int, k: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are at least ``percent`` alike."""
    near = _with_sides(pairs, sketches, ["n", "sketch"]).where("100 * least(n_a, n_b) >= %d * greatest(n_a, n_b)" % percent)
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, k)
    shared = F.size(F.array_intersect(union, F.array_intersect("sketch_a", "sketch_b")))
    near = stored(near.where(2 * shared >= F.size(union)).select("a", "b", "n_a", "n_b"), "near-pairs")
    members = near.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
    owners = sketches.join(members, "set_key", "left_semi").select("set_key", "owner.id", "owner.text_key")
    found = rows.join(owners, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_key")))
    # A row that occurs twice brings its text twice; both give the same set.
    sets = stored(found.select("set_key", "text").dropDuplicates(["set_key"]).select("set_key", _full_sets("text", width).alias("s")), "near-sets")
    common = F.size(F.array_intersect("s_a", "s_b"))
    checked = _with_sides(near, sets, ["s"]).select("a", "b", "n_a", "n_b", common.alias("common"))
    return checked.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select("a", "b")


def _rarest_values(sets: DataFrame, k: int, percent: int) -> DataFrame:
    """``(set_key, n, score, key)``: the sketch values under which each set is listed, and how common all of its values are.

    Sets that share ``m`` of their values also share one of each one's rarest
    ``size - m + 1``, whatever the order that "rarest" stands for.  A value that only one
    set holds takes up a place without a list.
    """
    values = sets.select("set_key", F.explode("sketch").alias("key"))
    common = values.groupBy("key").agg(F.count("*").alias("held")).where("held > 1")
    held = values.join(stored(common, "shared-values"), "key")
    held = held.groupBy("set_key").agg(F.sort_array(F.collect_list(F.struct("held", "key"))).alias("held"))
    # Sets of which all likely partners fit a sketch share a known part of them, larger ones at least half of a sketch.
    size = F.size("sketch")
    places = F.when(100 * F.col("n") <= percent * k, size - F.ceil(percent * size / 100)).otherwise(size - k // 2) + 1
    listed = held.join(sets, "set_key").withColumn("places", (places - (size - F.size("held"))).cast("int")).where("places > 0")
    score = F.aggregate("held", F.lit(0).cast("long"), lambda total, v: total + v["held"])
    return listed.select("set_key", "n", score.alias("score"), F.explode(F.slice("held", F.lit(1), F.col("places"))).alias("v")).select("set_key", "n", "score", F.col("v.key").alias("key"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75, k: int = 64) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Texts are linked when their shingle sets are at least ``percent`` alike;
    ``component_id`` is the smallest id reachable over links.  Null, empty and
    blank texts have no shingles and no links.  A row without an id is kept
    only if nothing with an id is linked to it.  Repeated ids keep their rows.
    """
    spark = docs.sparkSession
    prepare_python(spark)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    base = stored(rows.select("doc_id", F.xxhash64("text").alias("text_key"), _summary("text", width, k).alias("x")).select("doc_id", "text_key", "x.*"), "sketches")
    owner = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), "text_key")
    sets = stored(base.where("n > 0").groupBy("set_key").agg(F.min(owner).alias("owner"), F.first("n").alias("n"), F.first("sketch").alias("sketch")), "distinct-sets")
    lists = stored(_rarest_values(sets.select("set_key", "n", "sketch"), k, percent), "rarest-values")
    hubs = lists.groupBy("key").agg(F.count("*").alias("members"), F.max(F.struct("score", "set_key")).alias("hub")).where("members > 1").select("key", "hub.set_key")
    lists = stored(lists.drop("score").join(stored(hubs.withColumnRenamed("set_key", "hub"), "hubs"), "key"), "lists")

    stars = lists.where("set_key != hub").select(F.col("set_key").alias("a"), F.col("hub").alias("b")).distinct()
    first = stored(_confirm(stars, rows, sets, width, k, percent), "links")
    labels = stored(components(first), "labels")

    def labelled(df: DataFrame, name: str, out: str) -> DataFrame:
        side = labels.select(F.col("node").alias(name), F.col("component").alias(out))
        return df.join(side, name, "left").withColumn(out, F.coalesce(out, name))

    band = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100.0 / percent)))
    members = labelled(labelled(lists, "set_key", "at"), "hub", "hub_at").withColumn("band", band)
    members = stored(members, "members")
    mixed = stored(members.where("at != hub_at").select("key").distinct(), "mixed-lists")
    members = members.where("set_key != hub").join(mixed, "key").withColumn("stray", F.col("at") != F.col("hub_at")).select("key", "band", "set_key", "n", "at", "stray")
    # With the lists that each set is in, a pair is formed in the first list that both share, and in no other.
    within = members.groupBy("set_key").agg(F.collect_list("key").alias("keys"))
    members = stored(members.join(within, "set_key"), "mixed-members")
    strays = members.where("stray").select("key", F.explode(F.expr("array(band - 1, band, band + 1)")).alias("band"), *[F.col(c).alias(f"{c}_a") for c in ("set_key", "n", "at", "keys")])
    once = ~F.col("stray") | (F.col("set_key_a") < F.col("set_key"))
    alike = 100 * F.least("n", "n_a") >= percent * F.greatest("n", "n_a")
    first_shared = F.array_min(F.array_intersect("keys", "keys_a")) == F.col("key")
    rest = strays.join(members, ["key", "band"]).where((F.col("at") != F.col("at_a")) & once & alike & first_shared)
    rest = rest.select(F.least("set_key_a", "set_key").alias("a"), F.greatest("set_key_a", "set_key").alias("b"))
    links = first.unionByName(_confirm(rest, rows, sets, width, k, percent))
    groups = stored(components(links), "groups")

    named = sets.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    named = named.select("set_key", F.col("owner.id").alias("least_id"), F.coalesce("component", "set_key").alias("component"))
    least = named.groupBy("component").agg(F.min("least_id").alias("component_id"))
    found = stored(named.join(least, "component").select("set_key", "component_id"), "set-components")
    out = base.select("doc_id", "set_key", F.col("n").alias("n_shingles")).join(found, "set_key", "left")
    out = out.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    return out.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))

