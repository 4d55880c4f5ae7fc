"""Saved artefacts: product-vector models, user-vector datasets, run folders.

Product vectors are stored in MLlib's ``Word2VecModel`` layout (a
``metadata`` JSON line and a ``data`` Parquet dataset of ``word`` and
``vector ARRAY<FLOAT>``), so a model saved here loads with
``Word2VecModel.load`` and a model saved by MLlib reads here.  Reading goes
through a distributed Parquet scan and never builds the model on the driver.

Nothing is ever written over or deleted.  Replacing an artefact means
writing a new version: a training run writes all of its outputs under a new
run folder and then publishes the folder's name in a small ``published``
dataset at the output root.  Readers follow the latest published run, so
they never see a mix of two runs, and a run that failed half way is simply
never published.
"""

from __future__ import annotations

import datetime
import json
import time
import uuid

from pyspark.ml.feature import Word2VecModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartvec.functions.vectors import array_to_stored, stored_to_array
from cartvec.schemas import STORED_USER_VECTORS

MODEL_CLASS = "org.apache.spark.ml.feature.Word2VecModel"


def save_model(model: Word2VecModel, uri: str) -> None:
    """Save a fitted MLlib model at ``uri``, which must not exist yet.

    Models are never written over: a newer model goes to a new version or
    run folder (see :func:`publish_run`), which readers then follow.
    """
    model.write().save(uri)


def load_model(uri: str) -> Word2VecModel:
    """Load an MLlib model (its vectors are held on the driver; prefer
    :func:`load_product_vectors` for large vocabularies)."""
    return Word2VecModel.load(uri)


def save_product_vectors(spark: SparkSession, vectors: DataFrame, uri: str, params: dict | None = None) -> None:
    """Save a (word, vector) table as a model at ``uri``, which must not exist yet.

    The vectors are written by the executors; only the one-line metadata is
    created on the driver.
    """
    size = params.get("vectorSize") if params else None
    metadata = {
        "class": MODEL_CLASS,
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
        "uid": f"Word2Vec_{uuid.uuid4().hex[:12]}",
        "paramMap": dict(params or {}),
        "defaultParamMap": {
            "maxIter": 1,
            "maxSentenceLength": 1000,
            "minCount": 5,
            "numPartitions": 1,
            "stepSize": 0.025,
            "vectorSize": 100,
            "windowSize": 5,
        },
    }
    if size is not None:
        metadata["paramMap"]["vectorSize"] = size
    base = uri.rstrip("/")
    data = vectors.select(F.col("word").cast("string"), F.col("vector").cast("array<float>"))
    data.write.parquet(f"{base}/data")
    spark.createDataFrame([(json.dumps(metadata),)], "value string").coalesce(1).write.text(f"{base}/metadata")


def load_product_vectors(spark: SparkSession, uri: str) -> DataFrame:
    """The (word, vector ARRAY<FLOAT>) rows of a saved model, as a distributed scan."""
    return spark.read.parquet(f"{uri.rstrip('/')}/data").select("word", "vector")


def model_params(spark: SparkSession, uri: str) -> dict:
    """The metadata line of a saved model (parameters, Spark version)."""
    row = spark.read.text(f"{uri.rstrip('/')}/metadata").first()
    return json.loads(row[0]) if row else {}


def write_user_vectors(users: DataFrame, path: str, fmt: str = "json") -> None:
    """Write (user_id, products, user_vector) in the stored layout at ``path``,
    which must not exist yet: ``user_id``, ``buyed_products`` and the vector in
    stored form under ``product_embeddings``."""
    stored = users.select(
        F.col("user_id"),
        F.col("products").alias("buyed_products"),
        array_to_stored("user_vector").alias("product_embeddings"),
    )
    stored.write.format(fmt).save(path)


def read_user_vectors(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Every file of a stored user-vector dataset, with the vector as doubles."""
    stored = spark.read.schema(STORED_USER_VECTORS).format(fmt).load(path)
    return stored_user_vectors(stored)


def stored_user_vectors(stored: DataFrame) -> DataFrame:
    """(user_id, products, user_vector) from rows in the stored layout."""
    return stored.select(
        F.col("user_id"),
        F.col("buyed_products").alias("products"),
        stored_to_array("product_embeddings").alias("user_vector"),
    )


def new_run_dir(output_root: str) -> str:
    """A new run folder under ``output_root``, named by UTC start time (microseconds) and a random suffix."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{output_root.rstrip('/')}/runs/{stamp}-{uuid.uuid4().hex[:8]}"


def publish_run(spark: SparkSession, output_root: str, run_dir: str) -> None:
    """Record a completed run folder as the current one.

    Publishing appends one line, the publication time and the folder, to the
    ``published`` dataset at the output root.  Spark commits the line
    atomically, after every output of the run has been written, so a run
    that failed before this point is never read; the latest publication wins.
    """
    line = f"{time.time_ns():020d}\t{run_dir}"
    marker = spark.createDataFrame([(line,)], "value string").coalesce(1)
    marker.write.mode("append").text(f"{output_root.rstrip('/')}/published")


def current_run(spark: SparkSession, output_root: str) -> str:
    """The most recently published run folder under ``output_root``."""
    row = spark.read.text(f"{output_root.rstrip('/')}/published").agg(F.max("value")).first()
    if row is None or row[0] is None:
        raise FileNotFoundError(f"no published run under {output_root}")
    return row[0].split("\t", 1)[1].strip()
