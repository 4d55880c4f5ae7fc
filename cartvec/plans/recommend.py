"""Recommendation jobs: nearest products by cosine for stored users, purchasers and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartvec.operators import clean as C
from cartvec.operators.embeddings import user_vectors
from cartvec.operators.ranking import nearest, top_k_cosine
from cartvec.operators.requests import lookup_user
from cartvec.plans.vectors import saved_model_vectors, saved_user_vectors
from cartvec.sources.tables import read_table


def nearest_products(spark: SparkSession, tables_dir: str, user_id: int = 7, k: int = 10) -> DataFrame:
    """The ``k`` model products nearest to one stored user's vector."""
    row = lookup_user(saved_user_vectors(spark, tables_dir), user_id).select("user_vector").first()
    return nearest(saved_model_vectors(spark, tables_dir), list(row["user_vector"]), k)


def recommend_saved_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top-``k`` products for every stored user vector."""
    users = saved_user_vectors(spark, tables_dir).select("user_id", "user_vector")
    return top_k_cosine(users, saved_model_vectors(spark, tables_dir), k=k)


def _purchaser_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = C.clean_transactions(read_table(spark, tables_dir, "purchase_log"))
    return user_vectors(clean, saved_model_vectors(spark, tables_dir))


def recommend_for_purchasers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top-``k`` products for every purchaser, from the purchase log and the saved model."""
    users = _purchaser_vectors(spark, tables_dir).select("user_id", "user_vector")
    return top_k_cosine(users, saved_model_vectors(spark, tables_dir), k=k)


def recommend_excluding_purchased(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top-``k`` products for every purchaser among products the user has not bought."""
    users = _purchaser_vectors(spark, tables_dir).select("user_id", "user_vector", "bought")
    return top_k_cosine(users, saved_model_vectors(spark, tables_dir), k=k, exclude="bought")


def recommend_with_product_details(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Stored users' recommendations with a name and category from one clean record of each product."""
    recs = recommend_saved_users(spark, tables_dir, k)
    products = C.clean_products(read_table(spark, tables_dir, "product_records"))
    details = products.groupBy(F.col("product_id").cast("string").alias("product_id")).agg(
        F.min(F.struct("name", "category")).alias("_d")
    )
    return recs.join(details, "product_id", "left").select(
        "user_id", "rank", "product_id", "similarity", F.col("_d.name").alias("name"), F.col("_d.category").alias("category")
    )


def similar_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every model product, the ``k`` other products with the most similar vectors."""
    vectors = saved_model_vectors(spark, tables_dir)
    queries = vectors.select(F.col("word").alias("product_id"), F.col("vector"))
    return top_k_cosine(
        queries, vectors, k=k, key="product_id", query_vector="vector", exclude_self="product_id", item="similar_id"
    )


def approx_recommend_all_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Approximate top-``k`` for every stored user, probing the nearest clusters of products."""
    users = saved_user_vectors(spark, tables_dir).select("user_id", "user_vector")
    return top_k_cosine(users, saved_model_vectors(spark, tables_dir), k=k, approximate=True)


def approx_similar_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Approximate ``k`` nearest other products for every model product."""
    vectors = saved_model_vectors(spark, tables_dir)
    queries = vectors.select(F.col("word").alias("product_id"), F.col("vector"))
    return top_k_cosine(
        queries, vectors, k=k, key="product_id", query_vector="vector", exclude_self="product_id", item="similar_id",
        approximate=True,
    )


# Portable statements of the exact ranking jobs: cosine in double (0.0 with a
# zero vector), best first, ties broken by the smaller word.
_MODEL = "SELECT word, CAST(vector AS DOUBLE[]) AS v FROM model_vectors"

_COSINE = """CASE WHEN list_dot_product(q, q) = 0 OR list_dot_product(v, v) = 0 THEN 0.0
  ELSE list_dot_product(q, v) / (sqrt(list_dot_product(q, q)) * sqrt(list_dot_product(v, v))) END"""

_CLEAN = """SELECT DISTINCT transaction_id, product_id, user_id, timestamp FROM purchase_log
WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL"""

_PURCHASER_VECTORS = f"""
WITH c AS ({_CLEAN}),
j AS (SELECT c.*, m.vector FROM c LEFT JOIN model_vectors m ON CAST(c.product_id AS VARCHAR) = m.word)
SELECT user_id, list(DISTINCT CAST(product_id AS VARCHAR)) AS bought,
  [coalesce(sum(CAST(vector[1] AS DOUBLE)), 0) / count(*), coalesce(sum(CAST(vector[2] AS DOUBLE)), 0) / count(*),
   coalesce(sum(CAST(vector[3] AS DOUBLE)), 0) / count(*), coalesce(sum(CAST(vector[4] AS DOUBLE)), 0) / count(*),
   coalesce(sum(CAST(vector[5] AS DOUBLE)), 0) / count(*)] AS q
FROM j GROUP BY user_id
"""


def _ranked_sql(queries: str, key: str, where: str = "TRUE", item: str = "product_id") -> str:
    return f"""
WITH u AS ({queries}), m AS ({_MODEL}),
s AS (SELECT u.{key} AS {key}, m.word AS {item}, {_COSINE} AS similarity FROM u, m WHERE {where}),
r AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY similarity DESC, {item}) AS rank FROM s)
SELECT {key}, CAST(rank AS INTEGER) AS rank, {item}, similarity FROM r WHERE rank <= 10
"""


RECOMMEND_SAVED_USERS_SQL = _ranked_sql(
    'SELECT user_id, product_embeddings."values" AS q FROM user_vectors_saved', "user_id"
)

RECOMMEND_FOR_PURCHASERS_SQL = _ranked_sql(_PURCHASER_VECTORS, "user_id")

RECOMMEND_EXCLUDING_PURCHASED_SQL = _ranked_sql(_PURCHASER_VECTORS, "user_id", "NOT list_contains(u.bought, m.word)")

SIMILAR_PRODUCTS_SQL = _ranked_sql(
    "SELECT word AS product_id, CAST(vector AS DOUBLE[]) AS q FROM model_vectors", "product_id", "m.word <> u.product_id",
    item="similar_id",
)

NEAREST_PRODUCTS_SQL = f"""
WITH u AS (SELECT product_embeddings."values" AS q FROM user_vectors_saved WHERE user_id = 7), m AS ({_MODEL}),
s AS (SELECT m.word AS product_id, {_COSINE} AS similarity FROM u, m)
SELECT CAST(row_number() OVER (ORDER BY similarity DESC, product_id) AS INTEGER) AS rank, product_id, similarity
FROM s ORDER BY similarity DESC, product_id LIMIT 10
"""

RECOMMEND_WITH_PRODUCT_DETAILS_SQL = f"""
WITH r AS ({RECOMMEND_SAVED_USERS_SQL}),
p AS (
  SELECT CAST(product_id AS VARCHAR) AS product_id, min({{'name': name, 'category': category}}) AS d
  FROM product_records
  WHERE product_id IS NOT NULL AND name IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
  GROUP BY 1
)
SELECT r.user_id, r.rank, r.product_id, r.similarity, p.d.name AS name, p.d.category AS category
FROM r LEFT JOIN p ON r.product_id = p.product_id
"""
