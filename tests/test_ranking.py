"""Pooling and ranking: golden cases, a brute-force comparison and the block and approximate paths."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartvec.operators import clean as C
from cartvec.operators.embeddings import user_vectors
from cartvec.operators.ranking import _Block, _Clusters, _search, may_rank, nearest, top_k_cosine
from cartvec.schemas import TRANSACTIONS
from tests.test_cleaning import LOG

VECTORS = [("10", [1.0, 0.0]), ("20", [0.0, 1.0]), ("30", [1.0, 1.0]), ("40", [-1.0, 0.0]), ("50", [2.0, 2.0])]


@pytest.fixture
def vectors(spark):
    return spark.createDataFrame(VECTORS, "word string, vector array<double>")


@pytest.fixture
def pooled(spark, vectors):
    clean = C.clean_transactions(spark.createDataFrame(LOG, TRANSACTIONS))
    return user_vectors(clean, vectors)


def test_user_vectors_divide_by_full_history(pooled):
    got = {r["user_id"]: r["user_vector"] for r in pooled.collect()}
    assert np.allclose(got[1], [0.5, 0.25])
    assert np.allclose(got[2], [1 / 3, 2 / 3])
    assert got[3] == [0.0, 0.0]


def test_top_k_golden(pooled, vectors):
    rows = top_k_cosine(pooled.select("user_id", "user_vector"), vectors, k=10).collect()
    by_user = {}
    for r in sorted(rows, key=lambda r: (r["user_id"], r["rank"])):
        by_user.setdefault(r["user_id"], []).append((r["product_id"], round(r["similarity"], 6)))
    assert by_user[1][:3] == [("30", 0.948683), ("50", 0.948683), ("10", 0.894427)]
    assert by_user[2][:3] == [("30", 0.948683), ("50", 0.948683), ("20", 0.894427)]
    assert by_user[3][:3] == [("10", 0.0), ("20", 0.0), ("30", 0.0)]
    assert {u: len(v) for u, v in by_user.items()} == {1: 5, 2: 5, 3: 5}
    assert 4 not in by_user


def test_excluding_bought_products(pooled, vectors):
    queries = pooled.select("user_id", "user_vector", "products")
    rows = top_k_cosine(queries, vectors, k=10, exclude="products").collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["user_id"], r["rank"])):
        got.setdefault(r["user_id"], []).append(r["product_id"])
    assert got[1] == ["30", "50", "40"]
    assert got[2] == ["30", "50", "40"]
    assert got[3] == ["10", "20", "30", "40", "50"]


def test_array_output_and_null_queries(spark, vectors):
    queries = spark.createDataFrame([(1, [1.0, 0.0]), (2, None)], "user_id long, user_vector array<double>")
    got = {r["user_id"]: r["recommendations"] for r in top_k_cosine(queries, vectors, k=2, output="array").collect()}
    assert [x["product_id"] for x in got[1]] == ["10", "30"]
    assert got[2] is None


def test_nearest_one_query(vectors):
    rows = nearest(vectors, [1.0, 0.0], k=3).collect()
    assert [(r["rank"], r["product_id"]) for r in rows] == [(1, "10"), (2, "30"), (3, "50")]


def _random_case(spark, n_users=300, n_words=700, dims=5, seed=3):
    rng = np.random.default_rng(seed)
    words = rng.normal(size=(n_words, dims))
    words[5] = 0.0  # a zero product vector
    words[7] = words[8]  # two products with the same vector
    users = rng.normal(size=(n_users, dims))
    users[0] = 0.0  # a zero query
    cands = spark.createDataFrame([(str(i), words[i].tolist()) for i in range(n_words)], "word string, vector array<double>")
    queries = spark.createDataFrame([(i, users[i].tolist()) for i in range(n_users)], "user_id long, user_vector array<double>")
    return words, users, cands, queries


def _brute_force(words, users, k, exclude_self=False):
    labels = np.array([str(i) for i in range(len(words))])
    wn = np.linalg.norm(words, axis=1)
    out = {}
    for u, q in enumerate(users):
        qn = np.linalg.norm(q)
        sims = np.where((wn == 0) | (qn == 0), 0.0, words @ q / np.where(wn == 0, 1, wn) / (qn if qn else 1))
        order = sorted(range(len(words)), key=lambda j: (-sims[j], labels[j]))
        if exclude_self:
            order = [j for j in order if j != u]
        out[u] = [(labels[j], sims[j]) for j in order[:k]]
    return out


def _as_lists(rows, key="user_id", item="product_id"):
    got = {}
    for r in sorted(rows, key=lambda r: (r[key], r["rank"])):
        got.setdefault(r[key], []).append((r[item], r["similarity"]))
    return got


def test_matches_brute_force_single_and_many_blocks(spark):
    words, users, cands, queries = _random_case(spark)
    expected = _brute_force(words, users, 10)
    for max_block_bytes in (1 << 28, 8_000):
        got = _as_lists(top_k_cosine(queries, cands, k=10, max_block_bytes=max_block_bytes).collect())
        assert set(got) == set(expected)
        for u in expected:
            assert [w for w, _ in got[u]] == [w for w, _ in expected[u]], (max_block_bytes, u)
            assert np.allclose([s for _, s in got[u]], [s for _, s in expected[u]], atol=1e-9)


def test_similar_products_never_lists_itself(spark):
    words, _, cands, _ = _random_case(spark, n_users=1, n_words=200)
    queries = cands.select(F.col("word").alias("product_id"), "vector")
    rows = top_k_cosine(queries, cands, k=10, key="product_id", query_vector="vector", exclude_self="product_id", item="similar_id").collect()
    assert all(r["product_id"] != r["similar_id"] for r in rows)
    expected = _brute_force(words, words, 10, exclude_self=True)
    got = _as_lists(rows, key="product_id", item="similar_id")
    for i in range(len(words)):
        assert [w for w, _ in got[str(i)]] == [w for w, _ in expected[i]]


def test_approximate_recall_and_exact_scores(spark):
    words, users, cands, queries = _random_case(spark, n_users=400, n_words=3000)
    expected = _brute_force(words, users, 10)
    got = _as_lists(top_k_cosine(queries, cands, k=10, approximate=True).collect())
    hits = total = 0
    wn = {str(i): w for i, w in enumerate(words)}
    for u, items in got.items():
        assert len(items) == 10
        cut = expected[u][-1][1]
        sims = [s for _, s in items]
        assert all(a >= b - 1e-12 for a, b in zip(sims, sims[1:]))
        for w, s in items:
            q = users[u]
            v = wn[w]
            true = 0.0 if not np.linalg.norm(q) or not np.linalg.norm(v) else float(q @ v / np.linalg.norm(q) / np.linalg.norm(v))
            assert abs(true - s) < 1e-6
            hits += s >= cut - 1e-9
            total += 1
    assert hits / total >= 0.9


def _brute_force_with_near_ties(words, users, k, tol=1e-9):
    labels = [str(i) for i in range(len(words))]
    wn = np.linalg.norm(words, axis=1)
    out = {}
    for u, q in enumerate(users):
        qn = np.linalg.norm(q)
        sims = [0.0 if wn[j] == 0 or qn == 0 else float(words[j] @ q / wn[j] / qn) for j in range(len(words))]
        order = sorted(range(len(words)), key=lambda j: (-sims[j], labels[j]))
        groups, current = [], [order[0]]
        for a, b in zip(order, order[1:]):
            if sims[a] - sims[b] <= tol:
                current.append(b)
            else:
                groups.append(current)
                current = [b]
        groups.append(current)
        ranked = [j for g in groups for j in sorted(g, key=lambda j: labels[j])]
        out[u] = [labels[j] for j in ranked[:k]]
    return out


def test_heavy_and_near_ties_follow_the_word_order(spark):
    rng = np.random.default_rng(11)
    directions = rng.normal(size=(3, 4))
    words = directions[rng.integers(0, 3, size=400)] * rng.uniform(0.5, 2.0, size=(400, 1))
    words[::7] += 1e-13  # differences far below the tie tolerance
    users = rng.normal(size=(60, 4))
    users[3] = directions[1]
    cands = spark.createDataFrame([(str(i), words[i].tolist()) for i in range(len(words))], "word string, vector array<double>")
    queries = spark.createDataFrame([(i, users[i].tolist()) for i in range(len(users))], "user_id long, user_vector array<double>")
    expected = _brute_force_with_near_ties(words, users, 10)
    got = _as_lists(top_k_cosine(queries, cands, k=10).collect())
    for u in expected:
        assert [w for w, _ in got[u]] == expected[u], u


def test_approximate_over_several_blocks(spark):
    words, users, cands, queries = _random_case(spark, n_users=200, n_words=2000, seed=5)
    expected = _brute_force(words, users, 10)
    got = _as_lists(top_k_cosine(queries, cands, k=10, approximate=True, max_block_bytes=60_000).collect())
    hits = sum(s >= expected[u][-1][1] - 1e-9 for u, items in got.items() for _, s in items)
    assert all(len(items) == 10 for items in got.values()) and len(got) == 200
    assert hits / 2000 >= 0.9


def test_edge_sizes(spark, vectors):
    queries = spark.createDataFrame([(1, [1.0, 0.0])], "user_id long, user_vector array<double>")
    empty = spark.createDataFrame([], "word string, vector array<double>")
    assert top_k_cosine(queries, empty, k=10).count() == 0
    assert top_k_cosine(queries, vectors, k=50).count() == 5
    none = spark.createDataFrame([], "user_id long, user_vector array<double>")
    assert top_k_cosine(none, vectors, k=10).count() == 0
    assert top_k_cosine(queries, vectors, k=0).count() == 0


def test_array_output_over_several_blocks(spark):
    words, users, cands, queries = _random_case(spark, n_users=50, n_words=500, seed=9)
    with_null = queries.unionByName(spark.createDataFrame([(999, None)], "user_id long, user_vector array<double>"))
    one = {r["user_id"]: r["recommendations"] for r in top_k_cosine(with_null, cands, k=10, output="array").collect()}
    many = {r["user_id"]: r["recommendations"] for r in top_k_cosine(with_null, cands, k=10, output="array", max_block_bytes=8_000).collect()}
    assert set(one) == set(many) and one[999] is None and many[999] is None
    for u in range(50):
        assert [x["product_id"] for x in one[u]] == [x["product_id"] for x in many[u]]


def test_parallel_vectors_rank_alike_for_one_block_several_and_one_query(spark):
    # Parallel vectors differ from each other only by rounding, so the words decide.
    rng = np.random.default_rng(5)
    base = rng.normal(size=5)
    rows = [(str(i), [float(x) for x in base * rng.uniform(0.1, 9)]) for i in range(60)]
    table = spark.createDataFrame(rows, "word string, vector array<double>")
    query = [float(x) for x in base + 0.3]
    asked = spark.createDataFrame([(1, query)], "user_id long, user_vector array<double>")
    words = sorted(w for w, _ in rows)[:10]
    for got in (nearest(table, query), top_k_cosine(asked, table), top_k_cosine(asked, table, max_block_bytes=2_000)):
        assert [r["product_id"] for r in sorted(got.collect(), key=lambda r: r["rank"])] == words


def _unit(rng, n, dims=5):
    rows = rng.normal(size=(n, dims))
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def test_a_query_meets_few_blocks_but_every_one_that_holds_a_best_word():
    rng = np.random.default_rng(2)
    words, users, centres = _unit(rng, 40_000), _unit(rng, 200), _unit(rng, 60)
    cluster = ((words[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    clusters = _Clusters(centres, np.bincount(cluster, minlength=60), np.ones(60, np.int64), 60)
    best = np.argsort(-(users @ words.T), axis=1)[:, :10]
    floors = np.take_along_axis(users @ words.T, best[:, 9:], axis=1)[:, 0]
    rows, blocks = clusters.onward(users, np.full(200, 10), floors)
    met = set(zip(rows.tolist(), blocks.tolist()))
    assert all((u, cluster[w]) in met for u in range(200) for w in best[u])
    assert len(met) / 200 < 12


def test_many_blocks_leave_out_excluded_words(spark):
    words, users, cands, queries = _random_case(spark, n_users=120, n_words=900, seed=4)
    # Some leave out nothing, some a few of their best words, and the zero query all of the smallest.
    expected = _brute_force(words, users, 900)
    left_out = {u: [w for w, _ in expected[u][: (u % 4) * 5]] for u in expected} | {0: sorted(str(i) for i in range(900))[:895]}
    lists = spark.createDataFrame(list(left_out.items()), "user_id long, bought array<string>")
    rows = top_k_cosine(queries.join(lists, "user_id"), cands, k=10, exclude="bought", max_block_bytes=8_000).collect()
    got = _as_lists(rows)
    for u in expected:
        assert [w for w, _ in got[u]] == [w for w, _ in expected[u] if w not in set(left_out[u])][:10], u


def test_products_in_many_blocks_never_list_themselves(spark):
    words, _, cands, _ = _random_case(spark, n_users=1, n_words=600)
    asked = cands.select(F.col("word").alias("product_id"), "vector")
    rows = top_k_cosine(asked, cands, key="product_id", query_vector="vector", exclude_self="product_id", item="similar_id", max_block_bytes=8_000).collect()
    expected, got = _brute_force(words, words, 10, exclude_self=True), _as_lists(rows, key="product_id", item="similar_id")
    for i in range(len(words)):
        assert [w for w, _ in got[str(i)]] == [w for w, _ in expected[i]]


def test_only_hopeless_answers_are_ruled_out_before_ranking(spark):
    words, users, cands, _ = _random_case(spark, n_users=200, n_words=900, dims=20, seed=6)
    expected = _brute_force(words, users, 900)
    # Every third user's answer is among the best ten, the others' are far behind.
    answers = {u: expected[u][u % 10 if u % 3 == 0 else 400][0] for u in expected}
    rows = [(u, users[u].tolist(), words[int(w)].tolist()) for u, w in answers.items()]
    asked = spark.createDataFrame(rows, "user_id long, user_vector array<double>, answer array<double>")
    left = {r["user_id"] for r in may_rank(asked, cands, "answer").collect()}
    assert left == {u for u in expected if u % 3 == 0 or not users[u].any()}


def test_a_query_is_compared_with_few_words_of_a_block():
    rng = np.random.default_rng(7)
    words, users = _unit(rng, 40_000), _unit(rng, 100)
    block = _Block(pa.array([f"{i:05}" for i in range(len(words))]), words)
    scores = users @ words.T
    floors = np.sort(scores, axis=1)[:, -10]
    met = block.limits(users) >= floors[:, None] - 1e-9
    for u in range(len(users)):
        assert met[u, block.group_of[np.argsort(-scores[u])[:10]]].all()
    compared = (met * np.array([len(g) for g in block.groups])).sum(axis=1)
    assert compared.mean() < len(words) / 10


def test_a_search_over_alike_vectors_takes_the_smallest_words_left():
    words = np.tile([[0.6, 0.8]], (3000, 1))
    block = _Block(pa.array([f"{i:04}" for i in range(3000)]), words)
    left_out = (np.array([1, 1, 2]), np.array([0, 2, 1]))
    rows, found, sims = _search(np.array([[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]), block, 3, left_out)
    assert rows.tolist() == [0, 0, 0, 1, 1, 1, 2, 2, 2] and found.tolist() == [0, 1, 2, 1, 3, 4, 0, 2, 3]
    assert np.allclose(sims, [0.6] * 3 + [0.8] * 3 + [0.0] * 3)


def test_boxes_spare_a_query_most_clusters_but_none_that_holds_a_best_word():
    rng = np.random.default_rng(8)
    # Products lie close to their cluster's centre, so its box is much smaller than its side of the borders.
    users, centres = _unit(rng, 200), _unit(rng, 60)
    words = np.repeat(centres, 500, axis=0) + rng.normal(scale=0.03, size=(30_000, 5))
    words /= np.linalg.norm(words, axis=1)[:, None]
    cluster = ((words[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    boxes = tuple(np.array([end(words[cluster == c], axis=0) for c in range(60)]) for end in (np.min, np.max))
    sizes, slices = np.bincount(cluster, minlength=60), np.ones(60, np.int64)
    best = np.argsort(-(users @ words.T), axis=1)[:, :100]
    floors = np.take_along_axis(users @ words.T, best[:, 99:], axis=1)[:, 0]
    plain, boxed = (set(zip(*(x.tolist() for x in _Clusters(centres, sizes, slices, 60, b).onward(users, np.full(200, 10), floors)))) for b in (None, boxes))
    assert all((u, cluster[w]) in boxed for u in range(200) for w in best[u])
    assert boxed < plain and len(boxed) < 0.8 * len(plain)


def test_a_search_over_many_spans_finds_the_best_words():
    rng = np.random.default_rng(9)
    words, users = _unit(rng, 30_000), _unit(rng, 50)
    block = _Block(pa.array([f"{i:05}" for i in range(len(words))]), words)
    assert len(block.span_low) > 5
    rows, found, _ = _search(users, block, 10, (np.empty(0, np.int64), np.empty(0, np.int64)))
    assert found.reshape(50, 10).tolist() == np.argsort(-(users @ words.T), axis=1)[:, :10].tolist()
