"""Training properties, saved artefacts and run publication."""

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from cartvec.functions.json import encode
from cartvec.operators import clean as C
from cartvec.operators.embeddings import  model_vectors, product_vocabulary, user_vectors
from cartvec.operators.histories import purchase_histories
from cartvec.operators.ranking import top_k_cosine
from cartvec.schemas import TRANSACTIONS
from cartvec.sources import storage


def planted_purchases(spark, groups=5, per_group=20, users=500, purchases=40, seed=7):
    """Users who each buy only within one of several disjoint product groups."""
    rng = np.random.default_rng(seed)
    rows = []
    tid = 0
    for u in range(users):
        g = u % groups
        for p in rng.integers(0, per_group, size=purchases):
            rows.append((tid, int(g * per_group + p + 1), u + 1, 1, f"2024-03-{1 + tid % 28:02d} 10:00:{tid % 60:02d}"))
            tid += 1
    return spark.createDataFrame(rows, TRANSACTIONS)


@pytest.fixture(scope="module")
def planted(spark):
    return C.clean_transactions(planted_purchases(spark)).cache()


def test_model_round_trip_from_a_vector_table(spark, scratch):
    old = spark.createDataFrame([("9", [1.0, 1.0])], "word string, vector array<float>")
    vectors = spark.createDataFrame([("1", [0.5, -1.25]), ("2", [3.0, 0.0])], "word string, vector array<float>")
    root = f"{scratch}/models"
    for table in (old, vectors):  # the second version replaces the first for readers
        version = storage.new_run_dir(root)
        storage.save_product_vectors(spark, table, f"{version}/model", {"vectorSize": 2})
        storage.publish_run(spark, root, version)
    uri = f"{storage.current_run(spark, root)}/model"
    back = {r["word"]: r["vector"] for r in storage.load_product_vectors(spark, uri).collect()}
    assert back == {"1": [0.5, -1.25], "2": [3.0, 0.0]}
    model = Word2VecModel.load(uri)
    assert model.getVectors().count() == 2
    assert storage.model_params(spark, uri)["paramMap"]["vectorSize"] == 2
    with pytest.raises(Exception):
        storage.save_product_vectors(spark, vectors, uri)  # an existing model is never written over


def test_user_vectors_round_trip_and_sparse_form(spark, scratch):
    users = spark.createDataFrame([(1, ["10", "20"], [0.1, 0.2]), (2, ["30"], [0.0, 0.0])], "user_id int, products array<string>, user_vector array<double>")
    path = f"{scratch}/uv"
    storage.write_user_vectors(users, path)
    back = {r["user_id"]: (r["products"], r["user_vector"]) for r in storage.read_user_vectors(spark, path).collect()}
    assert back == {1: (["10", "20"], [0.1, 0.2]), 2: (["30"], [0.0, 0.0])}
    stored = spark.createDataFrame(
        [(3, ["1"], (0, 4, [1, 3], [2.0, 5.0])), (4, ["1"], (0, 0, [], []))],
        "user_id long, buyed_products array<string>, product_embeddings struct<type:tinyint,size:int,indices:array<int>,values:array<double>>",
    )
    got = {r["user_id"]: r["user_vector"] for r in storage.stored_user_vectors(stored).collect()}
    assert got == {3: [0.0, 2.0, 0.0, 5.0], 4: []}


def test_pooling_and_ranking_agree_with_mllib(spark, planted):
    histories = purchase_histories(planted)
    model = Word2Vec(vectorSize=5, minCount=3, seed=42, inputCol="products", outputCol="v").fit(histories.orderBy("user_id"))
    learned = model_vectors(model).select(F.col("product_id").alias("word"), "vector")
    ours = {r["user_id"]: np.array(r["user_vector"]) for r in user_vectors(planted, learned).collect()}
    theirs = {r["user_id"]: np.array(r["v"]) for r in model.transform(histories).select("user_id", vector_to_array("v").alias("v")).collect()}
    assert set(ours) == set(theirs)
    assert max(np.abs(ours[u] - theirs[u]).max() for u in ours) < 1e-6
    queries = spark.createDataFrame([(u, ours[u].tolist()) for u in list(ours)[:20]], "user_id long, user_vector array<double>")
    ranked = {}
    for r in top_k_cosine(queries, learned, k=10).collect():
        ranked.setdefault(r["user_id"], {})[r["product_id"]] = r["similarity"]
    for u, got in ranked.items():
        synonyms = {r["word"]: r["similarity"] for r in model.findSynonyms(Vectors.dense(ours[u]), 10).collect()}
        assert set(got) == set(synonyms)
        assert all(abs(got[w] - synonyms[w]) < 1e-6 for w in got)


def test_latest_publication_wins(spark, scratch):
    root = f"{scratch}/runs"
    first, second = storage.new_run_dir(root), storage.new_run_dir(root)
    storage.publish_run(spark, root, second)
    storage.publish_run(spark, root, first)  # published later, so current even though it started first
    assert storage.current_run(spark, root) == first
