"""Upkeep of stored datasets: compaction, erasure, and folding in new purchases.

Each job writes a new version beside the old one and then switches readers to
it, so a run that fails leaves the earlier data whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartvec.operators import clean as C
from cartvec.operators.embeddings import pool_token_vectors, vector_size
from cartvec.operators.histories import purchase_histories
from cartvec.operators.profiles import event_time
from cartvec.plans.vectors import saved_model_vectors, saved_user_vectors
from cartvec.schemas import TRANSACTIONS
from cartvec.session import work_dir
from cartvec.sources import storage
from cartvec.sources.parts import read_parts, write_part
from cartvec.sources.tables import read_table

DATED_PURCHASES = T.StructType([*TRANSACTIONS.fields, T.StructField("purchase_day", T.DateType())])


def purchase_day(timestamp: Column) -> Column:
    """The date of 'yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-ddTHH:mm:ssZ'; null for anything else."""
    iso = F.when(timestamp.rlike(r"^[^ T]{10}T[^ TZ]{8}Z\z"), F.concat(F.left(timestamp, F.lit(10)), F.lit(" "), F.substring(timestamp, 12, 8)))
    return F.to_date(event_time(F.coalesce(iso, timestamp)))


def compact_purchases(purchases: DataFrame, path: str) -> DataFrame:
    """Make ``purchases`` all of the dataset at ``path``, divided by purchase day; returns it as written.

    Spark gathers each day's rows into files near its advisory partition size:
    small ones are merged, and a day with very many rows is split.
    """
    rows = purchases.select(*TRANSACTIONS.names, purchase_day(F.col("timestamp")).alias("purchase_day"))
    write_part(rows.hint("rebalance", "purchase_day"), path, replace=True, partition_by="purchase_day")
    return read_parts(purchases.sparkSession, path, DATED_PURCHASES)


def compact_landed_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed purchases as one dataset divided by day."""
    return compact_purchases(read_table(spark, tables_dir, "purchase_log"), f"{work_dir(spark, 'compact')}/purchases")


def erase_user(tables: dict[str, DataFrame], user_id: int, root: str) -> DataFrame:
    """Write each table without one user's rows as the dataset ``root/<name>``, and report what went.

    (dataset, rows_before, rows_removed, rows_left), one row per table; the
    last is counted in what was written.  Rows with a null ``user_id`` stay.
    """
    spark = next(iter(tables.values())).sparkSession
    report = []
    for name, table in tables.items():
        theirs = F.count_if(F.col("user_id") == user_id)
        before, removed = table.agg(F.count(F.lit(1)), theirs).first()
        write_part(table.where(~F.col("user_id").eqNullSafe(F.lit(user_id))), f"{root}/{name}", replace=True)
        left, remaining = read_parts(spark, f"{root}/{name}", table.schema).agg(F.count(F.lit(1)), theirs).first()
        if remaining or before != removed + left:
            raise RuntimeError(f"{name}: {remaining} rows of the user are left, and {before} rows became {left}")
        report.append((name, before, removed, left))
    return spark.createDataFrame(report, "dataset string, rows_before long, rows_removed long, rows_left long")


def erase_user_data(spark: SparkSession, tables_dir: str, user_id: int = 7) -> DataFrame:
    """Remove one user from the landed purchases, landed profiles and stored user vectors."""
    tables = {name: read_table(spark, tables_dir, name) for name in ("purchase_log", "user_records", "user_vectors_saved")}
    return erase_user(tables, user_id, work_dir(spark, "erasure"))


def fold_in_purchases(saved: DataFrame, clean: DataFrame, vectors: DataFrame) -> DataFrame:
    """(user_id, products, user_vector): stored histories followed by newer clean purchases.

    The vectors are means over the longer histories; sums are taken from single purchases, never from a whole history.
    """
    dims = vector_size(vectors)
    stored = saved.select(F.col("user_id").cast("long").alias("user_id"), F.col("products").alias("_old"))
    newer = purchase_histories(clean).select(F.col("user_id").cast("long").alias("user_id"), F.col("products").alias("_new"))
    nothing = F.array().cast("array<string>")
    histories = stored.join(newer, "user_id", "full").select("user_id", F.concat(F.coalesce("_old", nothing), F.coalesce("_new", nothing)).alias("products"))
    tokens = stored.select("user_id", F.explode("_old").alias("token")).unionByName(
        clean.select(F.col("user_id").cast("long").alias("user_id"), F.col("product_id").cast("string").alias("token"))
    )
    means = pool_token_vectors(tokens, vectors, dims=dims).select("user_id", "user_vector")
    zeros = F.array(*[F.lit(0.0)] * dims)
    return histories.join(means, "user_id", "left").select("user_id", "products", F.coalesce("user_vector", zeros).alias("user_vector"))


def update_saved_user_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stored user vectors with the landed purchases folded in, and read them back."""
    clean = C.clean_transactions(read_table(spark, tables_dir, "purchase_log"))
    updated = fold_in_purchases(saved_user_vectors(spark, tables_dir), clean, saved_model_vectors(spark, tables_dir))
    root = work_dir(spark, "updated-vectors")
    run = storage.new_run_dir(root)
    storage.write_user_vectors(updated, f"{run}/user_vectors")
    storage.publish_run(spark, root, run)
    return storage.read_user_vectors(spark, f"{storage.current_run(spark, root)}/user_vectors")


COMPACT_LANDED_PURCHASES_SQL = """
SELECT *, CASE
  WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN CAST(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') AS DATE)
  WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN CAST(try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS DATE)
  END AS purchase_day
FROM purchase_log
"""

ERASE_USER_DATA_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, count(*) AS rows_before, count(*) FILTER (user_id = 7) AS rows_removed, "
    f"count(*) FILTER (user_id IS DISTINCT FROM 7) AS rows_left FROM {t}"
    for t in ("purchase_log", "user_records", "user_vectors_saved")
)

UPDATE_SAVED_USER_VECTORS_SQL = """
WITH c AS (
  SELECT DISTINCT transaction_id, product_id, user_id, timestamp FROM purchase_log
  WHERE transaction_id IS NOT NULL AND product_id IS NOT NULL AND user_id IS NOT NULL AND timestamp IS NOT NULL
),
h AS (SELECT user_id, list(CAST(product_id AS VARCHAR) ORDER BY timestamp, transaction_id, product_id) AS new FROM c GROUP BY user_id),
p AS (
  SELECT CAST(coalesce(s.user_id, h.user_id) AS BIGINT) AS user_id, list_concat(coalesce(s.buyed_products, []), coalesce(h.new, [])) AS products
  FROM user_vectors_saved s FULL JOIN h ON s.user_id = h.user_id
),
t AS (SELECT user_id, unnest(products) AS token FROM p),
v AS (
  SELECT user_id,
    coalesce(sum(CAST(m.vector[1] AS DOUBLE)), 0) AS a, coalesce(sum(CAST(m.vector[2] AS DOUBLE)), 0) AS b, coalesce(sum(CAST(m.vector[3] AS DOUBLE)), 0) AS c,
    coalesce(sum(CAST(m.vector[4] AS DOUBLE)), 0) AS d, coalesce(sum(CAST(m.vector[5] AS DOUBLE)), 0) AS e
  FROM t LEFT JOIN model_vectors m ON t.token = m.word GROUP BY user_id
)
SELECT p.user_id, products, [a / len(products), b / len(products), c / len(products), d / len(products), e / len(products)] AS user_vector
FROM p JOIN v ON p.user_id = v.user_id
"""
