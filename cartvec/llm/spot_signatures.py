"""Document fingerprints from spot signatures.

A signature is a chain of content words that follows a common word (the
anchor).  The words that most documents hold serve as anchors and never enter a
chain, so boilerplate without running prose leaves few traces.  A fingerprint
is the sorted set of a text's signature hashes, written as hexadecimal text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import regex
import xxhash
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from cartvec.llm.common import prepare_python

WORD = regex.compile(r"[\p{L}\p{N}]+")


def common_words(docs: DataFrame, text_col: str = "text", count: int = 60) -> list[str]:
    """The ``count`` words that the most documents hold; ties go to the smaller word."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1)))
    held = docs.select(F.explode(words).alias("word")).groupBy("word").count()
    return [r["word"] for r in held.orderBy(F.desc("count"), "word").limit(count).collect()]


def signatures(text: str | None, anchors: frozenset[str], chain: int = 2) -> list[str]:
    """Sorted distinct signature hashes of a text, as 8 hexadecimal digits each.

    A text with words but without a full chain gives one signature of all its
    words; one without words, none.
    """
    words = WORD.findall((text or "").lower())
    found, following = set(), []
    for word in reversed(words):
        if word in anchors:
            if len(following) >= chain:
                found.add(" ".join([word, *following[: -chain - 1 : -1]]))
        else:
            following.append(word)
            del following[:-chain]
    if not found and words:
        found = {" ".join(words)}
    return sorted({xxhash.xxh32_hexdigest(s) for s in found})


def likeness(a: list[str], b: list[str], least: float = 0.0) -> float:
    """Jaccard likeness of two signature sets; 1 for two empty ones.

    Where the sets' lengths alone rule out ``least``, the result is 0 without a comparison.
    """
    if not a and not b:
        return 1.0
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    common = len(set(a).intersection(b))
    return common / (len(a) + len(b) - common)


def _ranges_with_successor(docs: DataFrame, order_col: str) -> DataFrame:
    """``docs`` in ranges of ``order_col``, as partitions sorted by ``_range``, ``_after`` and ``order_col``.

    Every range ends with a copy of the row that follows it (``_after``); the
    last range is followed by the first.  Only the ranges' limits and first
    ids, as many as there are shuffle partitions, pass through the driver.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    at = F.coalesce(F.col(order_col).cast("double"), F.lit(float("-inf")))
    ids = docs.select(F.col(order_col).cast("double").alias("_at"))
    limits = sorted(set(ids.approxQuantile("_at", [i / parts for i in range(1, parts)], 0.25 / parts))) if parts > 1 else []
    # Bucketizer needs three limits at least; nothing lies beyond infinity.
    splits = [float("-inf"), *(limits or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_at", outputCol="_range").transform(docs.withColumn("_at", at)).drop("_at")
    lowest = F.min(F.struct(F.col(order_col).isNotNull(), F.col(order_col).alias("id")))
    heads = [(r["_range"], r["first"]["id"]) for r in ranged.groupBy("_range").agg(lowest.alias("first")).orderBy("_range").collect()]
    schema = StructType().add("_head", docs.schema[order_col].dataType).add("_before", DoubleType())
    before = spark.createDataFrame([(first, heads[i - 1][0]) for i, (_, first) in enumerate(heads)], schema)
    joined = ranged.join(F.broadcast(before), F.col(order_col).eqNullSafe(F.col("_head")), "left")
    own, copy = [F.struct(F.col(c).alias("range"), F.lit(after).alias("after")) for c, after in (("_range", False), ("_before", True))]
    places = F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, copy))
    placed = joined.withColumn("_place", F.explode(places)).select(*docs.columns, F.col("_place.range").alias("_range"), F.col("_place.after").alias("_after"))
    return placed.repartition(parts, "_range").sortWithinPartitions("_range", "_after", F.col(order_col).asc_nulls_first(), F.xxhash64(*docs.columns))


def compare_edits(docs: DataFrame, anchors: list[str], id_col: str = "doc_id", text_col: str = "text", chain: int = 2) -> DataFrame:
    """Every document's fingerprint, and how it stands an edit.

    The edit replaces the last half of a text's characters, rounded down, by as many from
    the beginning of the next document in order of ``id_col`` (a number), or by
    all of it if it is shorter; the first document follows the last.  Columns: ``id_col``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, and the likeness of the fingerprint to the
    edited text's (``near_edited``) and the next document's (``near_next``).
    A null text counts as empty.  Null ids come first; rows of one id follow each other in
    an order that their texts decide.  Each text is moved once.
    """
    prepare_python(docs.sparkSession)
    words = frozenset(anchors)
    rows = _ranges_with_successor(docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("_text")), id_col)
    names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def result(text: str, own: list[str], following: str, next_own: list[str]) -> tuple:
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        changed = signatures(edited, words, chain)
        digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
        return len(text), digest, "".join(own), "".join(changed), likeness(own, changed), likeness(own, next_own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            ids, out = [], []
            for key, text, place, after in zip(*batch.columns):
                text, place, after = text.as_py(), place.as_py(), after.as_py()
                if after and (last is None or last[2] != place):
                    continue  # A further row of the id that follows the range.
                own = signatures(text, words, chain)
                if last is not None and last[2] == place:
                    ids.append(last[3])
                    out.append(result(last[0], last[1], text, own))
                last = None if after else (text, own, place, key.as_py())
            columns = list(zip(*out)) or [[] for _ in names]
            types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.column(0).type), *[pa.array(c, t) for c, t in zip(columns, types)]], [id_col, *names])

    schema = StructType().add(id_col, docs.schema[id_col].dataType).add("n_chars", LongType())
    for name in names[1:]:
        schema = schema.add(name, DoubleType() if name.startswith("near") else StringType())
    return rows.mapInArrow(run, schema)
