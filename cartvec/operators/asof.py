"""As-of join: each row takes the latest fact of its key that is not later than itself.

Rows and facts of a key are merged in order of time, and the last fact is
carried forward, so no row is ever paired with more than one fact.  A key is
cut into spans of time, and each span starts with the fact in force at its
beginning.  A key with very many rows is thereby spread over many groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _span(at: Column, seconds: int) -> Column:
    return F.floor(F.unix_micros(at) / F.lit(seconds * 1_000_000)).cast("long")


def latest_before(rows: DataFrame, facts: DataFrame, key: str, at: str, out: str, span_seconds: int = 3600) -> DataFrame:
    """``rows`` with ``out``, a struct of the columns of the fact in force, or null.

    Both tables have ``key`` and the timestamp ``at``.  A fact counts from its
    own time on.  ``facts`` has one row for each key and time; rows may repeat.  Rows with a
    null key or time have no fact.
    """
    details = [c for c in facts.columns if c != key]
    told = facts.where(F.col(key).isNotNull() & F.col(at).isNotNull())
    told = told.select(F.col(key).alias("_key"), F.col(at).alias("_at"), _span(F.col(at), span_seconds).alias("_span"), F.struct(*details).alias("_fact"))
    asked = rows.select(F.col(key).alias("_key"), F.col(at).alias("_at"), _span(F.col(at), span_seconds).alias("_span"), F.struct("*").alias("_row"))

    # The fact in force when a span begins: one row per key and span with any rows or facts.
    closing = told.groupBy("_key", "_span").agg(F.max_by("_fact", "_at").alias("_fact"))
    spans = asked.select("_key", "_span", F.lit(None).cast(told.schema["_fact"].dataType).alias("_fact")).distinct().unionByName(closing)
    spans = spans.groupBy("_key", "_span").agg(F.first("_fact", ignorenulls=True).alias("_fact"))
    earlier = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    opening = spans.select("_key", "_span", F.last("_fact", ignorenulls=True).over(earlier).alias("_fact")).where(F.col("_fact").isNotNull())

    # At equal times facts come before rows, and the opening fact, which has no time, comes first of all.
    merged = told.unionByName(opening, allowMissingColumns=True).unionByName(asked, allowMissingColumns=True)
    so_far = Window.partitionBy("_key", "_span").orderBy(F.col("_at").asc_nulls_first(), F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    carried = merged.select("_key", "_at", "_row", F.last("_fact", ignorenulls=True).over(so_far).alias("_carried")).where(F.col("_row").isNotNull())
    known = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    return carried.select("_row.*", F.when(known, F.col("_carried")).alias(out))
