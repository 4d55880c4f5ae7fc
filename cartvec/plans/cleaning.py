"""Jobs over the landed tables: cleaning, histories, vocabulary and their profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartvec.operators import clean as C
from cartvec.operators import histories as H
from cartvec.operators import profiles as P
from cartvec.operators.embeddings import product_vocabulary as vocabulary_of
from cartvec.sources.tables import read_table


def _clean_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_transactions(read_table(spark, tables_dir, "purchase_log"))


def clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct complete purchases of the landed purchase log."""
    return _clean_purchases(spark, tables_dir)


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct complete product records (one row per version of an id)."""
    return C.clean_products(read_table(spark, tables_dir, "product_records"))


def clean_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct complete user records (one row per version of an id)."""
    return C.clean_users(read_table(spark, tables_dir, "user_records"))


def purchase_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchaser's full ordered list of product tokens."""
    return H.purchase_histories(_clean_purchases(spark, tables_dir))


def purchase_histories_capped(spark: SparkSession, tables_dir: str, cap: int = 50) -> DataFrame:
    """Every purchaser's latest ``cap`` purchases, in history order."""
    return H.purchase_histories_capped(_clean_purchases(spark, tables_dir), cap)


def product_vocabulary(spark: SparkSession, tables_dir: str, min_count: int = 3) -> DataFrame:
    """Products with at least ``min_count`` clean purchases, with their counts."""
    return vocabulary_of(_clean_purchases(spark, tables_dir), min_count)


def history_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many users have a history of each length."""
    return H.history_length_distribution(_clean_purchases(spark, tables_dir))


def purchase_log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What cleaning does to the purchase log, as one row of counts."""
    return P.purchase_log_profile(read_table(spark, tables_dir, "purchase_log"))


def conflicting_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User ids with more than one clean profile."""
    return P.conflicting_versions(C.clean_users(read_table(spark, tables_dir, "user_records")), "user_id")


def conflicting_product_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product ids with more than one clean record, and how many distinct prices they carry."""
    clean = C.clean_products(read_table(spark, tables_dir, "product_records"))
    return P.conflicting_versions(clean, "product_id", distinct_of="price")


def reused_transaction_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids shared by several clean purchases."""
    return P.reused_transaction_ids(_clean_purchases(spark, tables_dir))


def orphan_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean purchases of a product or user that has no landed record."""
    return P.orphan_purchases(
        _clean_purchases(spark, tables_dir),
        read_table(spark, tables_dir, "product_records"),
        read_table(spark, tables_dir, "user_records"),
    )


CLEAN_PURCHASES_SQL = """
SELECT DISTINCT transaction_id, product_id, user_id, timestamp FROM purchase_log
WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL
"""

CLEAN_TRANSACTIONS_SQL = CLEAN_PURCHASES_SQL

CLEAN_PRODUCTS_SQL = """
SELECT DISTINCT product_id, name, category, price FROM product_records
WHERE product_id IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
"""

CLEAN_USERS_SQL = """
SELECT DISTINCT user_id, name, age, gender FROM user_records
WHERE user_id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL
"""

PURCHASE_HISTORIES_SQL = f"""
SELECT user_id, list(CAST(product_id AS VARCHAR) ORDER BY timestamp, transaction_id, product_id) AS products
FROM ({CLEAN_PURCHASES_SQL}) GROUP BY user_id
"""

PURCHASE_HISTORIES_CAPPED_SQL = f"""
SELECT user_id, list(CAST(product_id AS VARCHAR) ORDER BY timestamp, transaction_id, product_id) AS products
FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, transaction_id DESC, product_id DESC) AS recency
  FROM ({CLEAN_PURCHASES_SQL})
) WHERE recency <= 50 GROUP BY user_id
"""

PRODUCT_VOCABULARY_SQL = f"""
SELECT CAST(product_id AS VARCHAR) AS product_id, count(*) AS n
FROM ({CLEAN_PURCHASES_SQL}) GROUP BY product_id HAVING count(*) >= 3
"""

HISTORY_LENGTH_DISTRIBUTION_SQL = f"""
SELECT purchases, count(*) AS users
FROM (SELECT user_id, count(*) AS purchases FROM ({CLEAN_PURCHASES_SQL}) GROUP BY user_id)
GROUP BY purchases
"""

PURCHASE_LOG_PROFILE_SQL = f"""
SELECT (SELECT count(*) FROM purchase_log) AS rows,
       (SELECT count(*) FROM purchase_log WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL
          AND user_id IS NOT NULL AND timestamp IS NOT NULL) AS complete_rows,
       (SELECT count(*) FROM ({CLEAN_PURCHASES_SQL})) AS distinct_purchases,
       (SELECT count(DISTINCT user_id) FROM ({CLEAN_PURCHASES_SQL})) AS buyers,
       (SELECT count(DISTINCT product_id) FROM ({CLEAN_PURCHASES_SQL})) AS products
"""

CONFLICTING_USER_RECORDS_SQL = f"""
SELECT user_id, count(*) AS versions FROM ({CLEAN_USERS_SQL}) GROUP BY user_id HAVING count(*) >= 2
"""

CONFLICTING_PRODUCT_RECORDS_SQL = f"""
SELECT product_id, count(*) AS versions, count(DISTINCT price) AS distinct_prices
FROM ({CLEAN_PRODUCTS_SQL}) GROUP BY product_id HAVING count(*) >= 2
"""

REUSED_TRANSACTION_IDS_SQL = f"""
SELECT transaction_id, count(*) AS purchases, count(DISTINCT user_id) AS users
FROM ({CLEAN_PURCHASES_SQL}) GROUP BY transaction_id HAVING count(*) >= 2
"""

ORPHAN_PURCHASES_SQL = f"""
WITH c AS ({CLEAN_PURCHASES_SQL}),
f AS (
  SELECT c.*,
    EXISTS (SELECT 1 FROM product_records p WHERE p.product_id = c.product_id) AS has_product,
    EXISTS (SELECT 1 FROM user_records u WHERE u.user_id = c.user_id) AS has_user
  FROM c
)
SELECT transaction_id, product_id, user_id, timestamp,
  CASE WHEN NOT has_product AND NOT has_user THEN 'both' WHEN NOT has_product THEN 'product' ELSE 'user' END AS missing
FROM f WHERE NOT has_product OR NOT has_user
"""
