"""Per-user purchase histories.

A history lists the product tokens of a user's clean purchases ordered by
(timestamp as text, transaction_id, product_id).  Because clean purchases
are distinct on those fields plus the user, the order is total and the same
on every run.  Repeat purchases stay in the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ORDER_FIELDS = ["timestamp", "transaction_id", "product_id"]


def ordered_tokens(collected: Column) -> Column:
    """Tokens of a collected list of (timestamp, transaction_id, product_id) structs, in history order."""
    return F.transform(F.sort_array(collected), lambda p: p.getField("product_id").cast("string"))


def history_entry() -> Column:
    return F.struct(*[F.col(c) for c in ORDER_FIELDS])


def purchase_histories(clean: DataFrame) -> DataFrame:
    """(user_id, products ARRAY<STRING>) for every user with a clean purchase.

    One shuffle on user_id; the list is built by a partial-then-final
    collect, so a very active user's rows are combined on the map side first.
    """
    return clean.groupBy("user_id").agg(ordered_tokens(F.collect_list(history_entry())).alias("products"))


def purchase_histories_capped(clean: DataFrame, cap: int = 50) -> DataFrame:
    """Histories limited to each user's latest ``cap`` purchases, in history order.

    The per-user limit is a ranked window; Spark applies it on both sides of
    the shuffle, so at most ``cap`` rows per user and map task cross it and a
    very active user never brings its full history into one task.
    """
    latest = Window.partitionBy("user_id").orderBy(*[F.col(c).desc() for c in ORDER_FIELDS])
    kept = clean.withColumn("_recency", F.row_number().over(latest)).where(F.col("_recency") <= cap)
    return kept.groupBy("user_id").agg(ordered_tokens(F.collect_list(history_entry())).alias("products"))


def history_lengths(clean: DataFrame) -> DataFrame:
    """(user_id, purchases): the length of each user's history, without building it."""
    return clean.groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases"))


def history_length_distribution(clean: DataFrame) -> DataFrame:
    """(purchases, users): how many users have a history of each length."""
    return history_lengths(clean).groupBy("purchases").agg(F.count(F.lit(1)).alias("users"))


def history_positions(clean: DataFrame, bucket_chars: int = 13) -> DataFrame:
    """Clean purchases with ``pos``, their 1-based place in the user's history.

    Positions are computed without gathering a user's purchases in one task:
    purchases are bucketed by a prefix of their timestamp text (the hour, by
    default), which respects history order; a small table of per-bucket
    counts gives each bucket's offset within the user, and a row number
    within the (user, bucket) group completes the position.  A very active
    user is therefore spread over one group per bucket.
    """
    bucketed = clean.withColumn("_bucket", F.substring("timestamp", 1, bucket_chars))
    counts = bucketed.groupBy("user_id", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    running = Window.partitionBy("user_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("user_id", "_bucket", F.coalesce(F.sum("_size").over(running), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("user_id", "_bucket").orderBy(*ORDER_FIELDS)
    placed = bucketed.join(offsets, ["user_id", "_bucket"]).withColumn("_rank", F.row_number().over(within))
    return placed.select(*clean.columns, (F.col("_offset") + F.col("_rank")).alias("pos")).drop("_bucket")


def history_sentences(clean: DataFrame, max_length: int = 1000) -> DataFrame:
    """Histories cut into consecutive sentences of at most ``max_length`` tokens.

    (user_id, chunk, products): the same sentences a skip-gram trainer makes
    by splitting each full history, built from bounded groups so that no
    history is ever held whole.
    """
    placed = history_positions(clean).withColumn("chunk", F.floor((F.col("pos") - 1) / max_length).cast("long"))
    return placed.groupBy("user_id", "chunk").agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("pos", F.col("product_id").cast("string").alias("token")))),
            lambda p: p.getField("token"),
        ).alias("products")
    )
