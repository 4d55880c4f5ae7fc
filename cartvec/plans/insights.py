"""Purchase insights: bestsellers, category preferences, sales figures and what users buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartvec.operators import clean as C
from cartvec.operators import profiles as P
from cartvec.operators.sales import sales_by_category
from cartvec.operators.sequences import next_products
from cartvec.schemas import PRODUCTS_TOPIC, TRANSACTIONS_TOPIC
from cartvec.sources.tables import read_table


def popular_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most purchased products, a fallback for users without a vector."""
    return P.popular_products(C.clean_transactions(read_table(spark, tables_dir, "purchase_log")), k)


def category_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each purchaser's purchases and share per product category."""
    return P.category_affinity(
        C.clean_transactions(read_table(spark, tables_dir, "purchase_log")),
        C.clean_products(read_table(spark, tables_dir, "product_records")),
    )


def next_purchase_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every product, the ``k`` products that users most often buy directly after it."""
    return next_products(C.clean_transactions(read_table(spark, tables_dir, "purchase_log")), k)


def daily_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases, units and revenue per day and category, at the prices in force when the purchases were made."""
    messages = read_table(spark, tables_dir, "topic_messages")
    return sales_by_category(messages.where(messages.topic == TRANSACTIONS_TOPIC), messages.where(messages.topic == PRODUCTS_TOPIC))


_CLEAN = """SELECT DISTINCT transaction_id, product_id, user_id, timestamp FROM purchase_log
WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL"""

POPULAR_PRODUCTS_SQL = f"""
WITH c AS ({_CLEAN}),
p AS (SELECT CAST(product_id AS VARCHAR) AS product_id, count(*) AS purchases, count(DISTINCT user_id) AS buyers
      FROM c GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, buyers DESC, product_id) AS INTEGER) AS rank, product_id, purchases, buyers
FROM p ORDER BY purchases DESC, buyers DESC, product_id LIMIT 10
"""

CATEGORY_AFFINITY_SQL = f"""
WITH c AS ({_CLEAN}),
cp AS (
  SELECT DISTINCT product_id, name, category, price FROM product_records
  WHERE product_id IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
),
one AS (SELECT product_id, min({{'name': name, 'category': category}}).category AS category FROM cp GROUP BY product_id),
counted AS (SELECT c.user_id, one.category, count(*) AS purchases FROM c JOIN one ON c.product_id = one.product_id GROUP BY 1, 2)
SELECT user_id, category, purchases, purchases / sum(purchases) OVER (PARTITION BY user_id) AS share FROM counted
"""

NEXT_PURCHASE_PRODUCTS_SQL = f"""
WITH c AS ({_CLEAN}),
s AS (
  SELECT product_id, lead(product_id) OVER (PARTITION BY user_id ORDER BY timestamp, transaction_id, product_id) AS next_id FROM c
),
t AS (SELECT product_id, next_id, count(*) AS times FROM s WHERE product_id <> next_id GROUP BY ALL),
r AS (
  SELECT *, times / sum(times) OVER (PARTITION BY product_id) AS share,
    row_number() OVER (PARTITION BY product_id ORDER BY times DESC, next_id) AS rank
  FROM t
)
SELECT product_id, CAST(rank AS INTEGER) AS rank, next_id, times, share FROM r WHERE rank <= 10
"""


def _integer(field: str) -> str:
    """A whole JSON number of 32 bits; null for text, fractions and anything else."""
    return f"CASE WHEN json_type(o, '$.{field}') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(o->>'$.{field}' AS INTEGER) END AS {field}"


DAILY_CATEGORY_SALES_SQL = f"""
WITH j AS (
  SELECT topic, timestamp AS moment, "partition", "offset", TRY_CAST(decode(value) AS JSON) AS o FROM topic_messages WHERE json_valid(decode(value))
),
t AS (
  SELECT {_integer("transaction_id")}, {_integer("product_id")}, {_integer("user_id")}, {_integer("quantity")}, o->>'$.timestamp' AS made
  FROM j WHERE topic = 'shop.transactions' AND json_type(o) = 'OBJECT'
),
s AS (
  SELECT transaction_id, product_id, user_id, made, max(quantity) AS quantity,
    CAST(try_strptime(made, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC' AS moment
  FROM t
  WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL AND quantity IS NOT NULL
    AND regexp_full_match(made, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  GROUP BY ALL
),
p AS (
  SELECT moment, "partition", "offset", {_integer("product_id")}, o->>'$.name' AS name, o->>'$.category' AS category,
    CASE WHEN json_type(o, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(o->>'$.price' AS FLOAT) END AS price
  FROM j WHERE topic = 'shop.products' AND json_type(o) = 'OBJECT'
),
f AS (
  SELECT * FROM p WHERE product_id IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY product_id, moment ORDER BY "partition" DESC, "offset" DESC) = 1
)
SELECT CAST(s.moment AT TIME ZONE 'UTC' AS DATE) AS day, lower(trim(f.category)) AS category, count(*) AS purchases,
  CAST(sum(quantity) AS BIGINT) AS units, sum(quantity * CAST(f.price AS DOUBLE)) AS revenue
FROM s ASOF LEFT JOIN f ON s.product_id = f.product_id AND s.moment >= f.moment
WHERE s.moment IS NOT NULL GROUP BY ALL
"""
