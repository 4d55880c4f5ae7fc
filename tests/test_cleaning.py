"""Cleaning, histories and vocabulary on a small purchase log with every odd case."""

import pytest

from cartvec.operators import clean as C
from cartvec.operators import histories as H
from cartvec.operators import profiles as P
from cartvec.operators.embeddings import product_vocabulary
from cartvec.schemas import PRODUCTS, TRANSACTIONS, USERS

LOG = [
    (0, 10, 1, 1, "2024-06-01 10:00:00"),
    (0, 10, 1, 1, "2024-06-01 10:00:00"),  # exact repeat
    (0, 10, 1, 5, "2024-06-01 10:00:00"),  # differs only in quantity
    (2, 10, 1, 1, "2024-06-01 10:00:06"),  # bought again
    (1, 20, 1, 2, "2024-06-01 10:00:03"),  # arrives out of order
    (3, 99, 1, 1, "2024-06-01 10:00:09"),  # rare product
    (4, 20, 2, None, "2024-06-01 10:00:12"),  # null quantity
    (5, 10, 2, 1, "2024-06-01 10:00:15"),
    (0, 20, 2, 1, "2024-06-02 09:00:00"),  # reused transaction id
    (6, 98, 3, 1, "2024-06-01 10:00:18"),  # only a rare product
    (7, None, 3, 1, "2024-06-01 10:00:21"),  # null product
    (8, 10, None, 1, "2024-06-01 10:00:24"),  # null user
]


@pytest.fixture
def log(spark):
    return spark.createDataFrame(LOG, TRANSACTIONS)


def test_clean_transactions(log):
    rows = sorted(map(tuple, C.clean_transactions(log).collect()))
    assert len(rows) == 8
    assert (0, 10, 1, "2024-06-01 10:00:00") in rows
    assert (0, 20, 2, "2024-06-02 09:00:00") in rows
    assert (4, 20, 2, "2024-06-01 10:00:12") in rows


def test_histories_are_ordered_and_keep_repeats(log):
    got = {r["user_id"]: r["products"] for r in H.purchase_histories(C.clean_transactions(log)).collect()}
    assert got == {1: ["10", "20", "10", "99"], 2: ["20", "10", "20"], 3: ["98"]}


def test_histories_order_ids_numerically(spark):
    rows = [(10, 5, 1, 1, "t"), (9, 5, 1, 1, "t"), (9, 40, 1, 1, "t"), (9, 100, 1, 1, "t")]
    got = H.purchase_histories(C.clean_transactions(spark.createDataFrame(rows, TRANSACTIONS))).first()["products"]
    assert got == ["5", "40", "100", "5"]


def test_capped_histories_keep_the_latest(spark):
    rows = [(i, i % 7, 1, 1, f"2024-06-01 10:{i:02d}:00") for i in range(60)] + [(0, 3, 2, 1, "2024-06-01 10:00:00")]
    clean = C.clean_transactions(spark.createDataFrame(rows, TRANSACTIONS))
    full = {r["user_id"]: r["products"] for r in H.purchase_histories(clean).collect()}
    capped = {r["user_id"]: r["products"] for r in H.purchase_histories_capped(clean, 50).collect()}
    assert capped[1] == full[1][-50:]
    assert capped[2] == full[2]


def test_vocabulary_counts_purchases(log):
    got = {r["product_id"]: r["n"] for r in product_vocabulary(C.clean_transactions(log), 3).collect()}
    assert got == {"10": 3, "20": 3}


def test_history_length_distribution(log):
    got = {r["purchases"]: r["users"] for r in H.history_length_distribution(C.clean_transactions(log)).collect()}
    assert got == {4: 1, 3: 1, 1: 1}


def test_clean_products_and_users_keep_versions(spark):
    products = spark.createDataFrame(
        [(1, "Lamp", "Home", 9.5), (1, "Lamp", "Home", 9.5), (1, "Lamp ", "Home", 9.5), (1, None, "Home", 9.5),
         (2, "Cup", "Home", float("nan")), (3, "Box", "Home", 0.0)],
        PRODUCTS,
    )
    assert sorted((r["product_id"], r["name"]) for r in C.clean_products(products).collect()) == [(1, "Lamp"), (1, "Lamp "), (3, "Box")]
    users = spark.createDataFrame(
        [(1, "Ana", 30, "F"), (1, "Ana", 30, "F"), (1, "ana", 30, "F"), (1, "Ana", None, "F")], USERS
    )
    assert C.clean_users(users).count() == 2
    conflicts = P.conflicting_versions(C.clean_users(users), "user_id").collect()
    assert [(r["user_id"], r["versions"]) for r in conflicts] == [(1, 2)]


def test_orphans_and_reused_ids(spark, log):
    clean = C.clean_transactions(log)
    products = spark.createDataFrame([(10, "a", "b", 1.0), (10, "a", "b", 2.0), (20, None, None, None)], PRODUCTS)
    users = spark.createDataFrame([(1, "x", 20, "M"), (1, "y", 20, "M")], USERS)
    got = {(r["transaction_id"], r["product_id"], r["user_id"]): r["missing"] for r in P.orphan_purchases(clean, products, users).collect()}
    assert got[(3, 99, 1)] == "product"
    assert got[(4, 20, 2)] == "user"
    assert got[(6, 98, 3)] == "both"
    assert (0, 10, 1) not in got
    assert len(got) == 5
    reused = {r["transaction_id"]: (r["purchases"], r["users"]) for r in P.reused_transaction_ids(clean).collect()}
    assert reused == {0: (2, 2)}


def test_purchase_log_profile(log):
    row = P.purchase_log_profile(log).first()
    assert tuple(row) == (12, 10, 8, 3, 4)


def test_repeats_are_compared_only_after_purchases_are_dealt_out(spark):
    clean = C.clean_transactions(spark.createDataFrame(LOG, TRANSACTIONS))
    plan = clean._jdf.queryExecution().sparkPlan().toString()
    # Merging before the shuffle would hold most purchases of a large file in one task's memory.
    assert plan.rindex("HashAggregate") < plan.index("RepartitionByExpression" if "RepartitionByExpression" in plan else "Exchange")
