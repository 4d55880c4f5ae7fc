"""Sales figures: purchases valued at the price in force when they were made."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartvec.functions.json import decode, is_complete
from cartvec.operators.asof import latest_before
from cartvec.operators.profiles import event_time
from cartvec.schemas import PRODUCTS, PURCHASE_KEY, TRANSACTIONS


def price_changes(messages: DataFrame) -> DataFrame:
    """(product_id, at, category, price): complete product records; at one time the one with the highest place counts."""
    records = decode(messages, PRODUCTS, keep=["timestamp", "partition", "offset"]).where(is_complete(PRODUCTS))
    last = F.max(F.struct("partition", "offset", "category", "price")).alias("_last")
    return records.groupBy("product_id", F.col("timestamp").alias("at")).agg(last).select("product_id", "at", "_last.category", "_last.price")


def sales_by_category(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """(day, category, purchases, units, revenue) from purchase and product messages.

    Copies of a purchase count once, with the largest quantity.  Purchases
    without an earlier product record form a row with a null category and
    revenue.  Sales of a product within one second are added up before they are
    valued, so a bestseller brings at most one row for each second.
    """
    rows = decode(purchases, TRANSACTIONS).where(is_complete(TRANSACTIONS)).withColumn("at", event_time(F.col("timestamp")))
    distinct = rows.where(F.col("at").isNotNull()).groupBy(*PURCHASE_KEY, "at").agg(F.max("quantity").alias("quantity"))
    sold = distinct.groupBy("product_id", "at").agg(F.count(F.lit(1)).alias("purchases"), F.sum("quantity").alias("units"))
    valued = latest_before(sold, price_changes(products), "product_id", "at", "record")
    category = F.lower(F.trim("record.category"))
    return valued.groupBy(F.to_date("at").alias("day"), category.alias("category")).agg(
        F.sum("purchases").alias("purchases"),
        F.sum("units").alias("units"),
        F.sum(F.col("units") * F.col("record.price").cast("double")).alias("revenue"),
    )
