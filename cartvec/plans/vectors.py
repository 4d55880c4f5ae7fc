"""Jobs over saved vectors: reading, pooling, round trips and consistency checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartvec.operators import clean as C
from cartvec.operators import profiles as P
from cartvec.operators.embeddings import user_vectors, vector_table
from cartvec.operators.requests import lookup_user
from cartvec.session import work_dir
from cartvec.sources import storage
from cartvec.sources.tables import read_table


def saved_user_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, products, user_vector) from the stored user-vector table."""
    return storage.stored_user_vectors(read_table(spark, tables_dir, "user_vectors_saved"))


def saved_model_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, vector ARRAY<DOUBLE>) of the saved model."""
    return vector_table(read_table(spark, tables_dir, "model_vectors"))


def read_saved_user_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored user vectors with the vector extracted as plain doubles."""
    return saved_user_vectors(spark, tables_dir)


def lookup_user_vector(spark: SparkSession, tables_dir: str, user_id: int = 7) -> DataFrame:
    """One user's stored vector; raises ``LookupError`` when the user has none."""
    return lookup_user(saved_user_vectors(spark, tables_dir), user_id).select("user_id", "user_vector")


def user_vectors_from_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every purchaser's history and its mean saved-model vector."""
    clean = C.clean_transactions(read_table(spark, tables_dir, "purchase_log"))
    return user_vectors(clean, saved_model_vectors(spark, tables_dir)).select("user_id", "products", "user_vector")


def user_vectors_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish purchasers' vectors as a new stored JSON version and read every file of the current version back."""
    root = work_dir(spark, "user-vectors")
    version = storage.new_run_dir(root)
    storage.write_user_vectors(user_vectors_from_model(spark, tables_dir), f"{version}/user_vectors", fmt="json")
    storage.publish_run(spark, root, version)
    back = storage.read_user_vectors(spark, f"{storage.current_run(spark, root)}/user_vectors", fmt="json")
    return back.select(F.col("user_id").cast("int").alias("user_id"), "products", "user_vector")


def model_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the saved model's vectors as the current model version and load them back from it."""
    root = work_dir(spark, "model")
    version = storage.new_run_dir(root)
    vectors = read_table(spark, tables_dir, "model_vectors")
    storage.save_product_vectors(spark, vectors, f"{version}/model", {"vectorSize": 5, "minCount": 3})
    storage.publish_run(spark, root, version)
    return storage.load_product_vectors(spark, f"{storage.current_run(spark, root)}/model")


def saved_vectors_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stored user vector is the mean of the model's vectors over its stored history."""
    return P.saved_vectors_consistency(saved_user_vectors(spark, tables_dir), saved_model_vectors(spark, tables_dir))


def user_vocabulary_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per purchaser, how much of the history the saved model knows."""
    clean = C.clean_transactions(read_table(spark, tables_dir, "purchase_log"))
    return P.user_vocabulary_coverage(clean, saved_model_vectors(spark, tables_dir))


def model_vector_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension, finiteness, length and catalogue membership of every model vector."""
    return P.model_vector_check(read_table(spark, tables_dir, "model_vectors"), read_table(spark, tables_dir, "product_records"))


READ_SAVED_USER_VECTORS_SQL = """
SELECT user_id, buyed_products AS products,
  CASE WHEN product_embeddings.type = 0 THEN
    list_transform(range(product_embeddings.size), lambda i: coalesce(
      product_embeddings."values"[list_position(product_embeddings.indices, CAST(i AS INTEGER))], 0.0))
  ELSE product_embeddings."values" END AS user_vector
FROM user_vectors_saved
"""

LOOKUP_USER_VECTOR_SQL = """
SELECT user_id, product_embeddings."values" AS user_vector FROM user_vectors_saved WHERE user_id = 7
"""

_CLEAN = """SELECT DISTINCT transaction_id, product_id, user_id, timestamp FROM purchase_log
WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL"""

USER_VECTORS_FROM_MODEL_SQL = f"""
WITH c AS ({_CLEAN}),
j AS (SELECT c.*, m.vector FROM c LEFT JOIN model_vectors m ON CAST(c.product_id AS VARCHAR) = m.word)
SELECT user_id,
  list(CAST(product_id AS VARCHAR) ORDER BY timestamp, transaction_id, product_id) AS products,
  [coalesce(sum(CAST(vector[1] AS DOUBLE)), 0) / count(*), coalesce(sum(CAST(vector[2] AS DOUBLE)), 0) / count(*),
   coalesce(sum(CAST(vector[3] AS DOUBLE)), 0) / count(*), coalesce(sum(CAST(vector[4] AS DOUBLE)), 0) / count(*),
   coalesce(sum(CAST(vector[5] AS DOUBLE)), 0) / count(*)] AS user_vector
FROM j GROUP BY user_id
"""

USER_VECTORS_ROUND_TRIP_SQL = USER_VECTORS_FROM_MODEL_SQL

MODEL_ROUND_TRIP_SQL = "SELECT word, vector FROM model_vectors"

USER_VOCABULARY_COVERAGE_SQL = f"""
WITH c AS ({_CLEAN})
SELECT user_id, count(*) AS purchases, count(m.word) AS known_purchases,
  count(DISTINCT c.product_id) AS distinct_products
FROM c LEFT JOIN model_vectors m ON CAST(c.product_id AS VARCHAR) = m.word GROUP BY user_id
"""

MODEL_VECTOR_CHECK_SQL = """
SELECT word, CAST(len(vector) AS INTEGER) AS dims,
  list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x))) AS finite,
  sqrt(list_sum(list_transform(vector, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))) AS norm,
  word IN (SELECT CAST(product_id AS VARCHAR) FROM product_records WHERE product_id IS NOT NULL) AS in_catalog
FROM model_vectors
"""

SAVED_VECTORS_CONSISTENCY_SQL = """
WITH t AS (SELECT user_id, unnest(buyed_products) AS token FROM user_vectors_saved),
n AS (SELECT user_id, len(buyed_products) AS n FROM user_vectors_saved),
s AS (
  SELECT t.user_id, sum(CAST(m.vector[1] AS DOUBLE)) AS s1, sum(CAST(m.vector[2] AS DOUBLE)) AS s2,
    sum(CAST(m.vector[3] AS DOUBLE)) AS s3, sum(CAST(m.vector[4] AS DOUBLE)) AS s4, sum(CAST(m.vector[5] AS DOUBLE)) AS s5
  FROM t LEFT JOIN model_vectors m ON t.token = m.word GROUP BY t.user_id
)
SELECT u.user_id,
  coalesce(len(u.product_embeddings."values") = 5
   AND abs(u.product_embeddings."values"[1] - coalesce(s.s1, 0) / n.n) <= 1e-6
   AND abs(u.product_embeddings."values"[2] - coalesce(s.s2, 0) / n.n) <= 1e-6
   AND abs(u.product_embeddings."values"[3] - coalesce(s.s3, 0) / n.n) <= 1e-6
   AND abs(u.product_embeddings."values"[4] - coalesce(s.s4, 0) / n.n) <= 1e-6
   AND abs(u.product_embeddings."values"[5] - coalesce(s.s5, 0) / n.n) <= 1e-6, false) AS consistent
FROM user_vectors_saved u JOIN n ON u.user_id = n.user_id LEFT JOIN s ON u.user_id = s.user_id
"""
