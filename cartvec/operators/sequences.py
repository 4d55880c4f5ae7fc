"""What users buy next: steps between neighbouring purchases of their histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartvec.operators.histories import history_positions


def purchase_steps(clean: DataFrame, chunk: int = 1000) -> DataFrame:
    """(product_id, next_id) for every two neighbouring purchases of a user.

    Histories are cut into chunks by position.  Each chunk also gets the first
    purchase of the next one, so a very active user's steps are found in many groups.
    """
    placed = history_positions(clean).select("user_id", "product_id", (F.col("pos") - 1).alias("pos"))
    own = F.floor(F.col("pos") / chunk)
    in_chunks = F.when((F.col("pos") % chunk == 0) & (F.col("pos") > 0), F.array(own, own - 1)).otherwise(F.array(own))
    order = Window.partitionBy("user_id", "_chunk").orderBy("pos")
    rows = placed.withColumn("_chunk", F.explode(in_chunks)).withColumn("next_id", F.lead("product_id").over(order))
    return rows.where(F.col("next_id").isNotNull()).select("product_id", "next_id")


def next_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """(product_id, rank, next_id, times, share): the ``k`` other products most often bought directly after each.

    ``share`` is of all steps from the product to another; ties go to the smaller id.
    """
    steps = purchase_steps(clean).where(F.col("product_id") != F.col("next_id"))
    times = steps.groupBy("product_id", "next_id").agg(F.count(F.lit(1)).alias("times"))
    of_product = Window.partitionBy("product_id")
    best = of_product.orderBy(F.desc("times"), "next_id")
    ranked = times.withColumn("_all", F.sum("times").over(of_product)).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("product_id", "rank", "next_id", "times", (F.col("times") / F.col("_all")).alias("share"))
