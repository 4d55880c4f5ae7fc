"""Compaction, erasure, folding in purchases, and next purchases.  All purchases and messages are made up for the tests."""

import random
from collections import Counter

import pytest

from cartvec.functions.json import decode
from cartvec.operators.clean import clean_transactions
from cartvec.operators.sequences import next_products, purchase_steps
from cartvec.plans.upkeep import  fold_in_purchases
from cartvec.schemas import TRANSACTIONS

TIMES = ["2024-03-01 10:00:00", "2024-03-02T23:59:59Z", "2024-02-30 10:00:00", "", None, "2024-03-01", "2024-03-01 10:00:00 "]


def log(spark):
    rows = [(i, i % 5, i % 3, 1, TIMES[i % len(TIMES)]) for i in range(40)]
    return spark.createDataFrame([*rows, *rows[:9], (None,) * 5], TRANSACTIONS)


def test_new_purchases_follow_the_stored_history(spark):
    saved = spark.createDataFrame([(1, ["5", None, "x"], [9.0, 9.0]), (2, ["5"], [9.0, 9.0]), (3, ["x"], [9.0, 9.0])], "user_id long, products array<string>, user_vector array<double>")
    new = [(2, 6, 1, 1, "2024-03-02 00:00:00"), (1, 5, 1, 1, "2024-03-01 00:00:00"), (3, 8, 4, 1, "2024-03-01 00:00:00")]
    vectors = spark.createDataFrame([("5", [1.0, 0.0]), ("6", [0.0, 5.0])], "word string, vector array<double>")
    got = {r.user_id: (r.products, r.user_vector) for r in fold_in_purchases(saved, clean_transactions(spark.createDataFrame(new, TRANSACTIONS)), vectors).collect()}
    assert got == {1: (["5", None, "x", "5", "6"], [0.4, 1.0]), 2: (["5"], [1.0, 0.0]), 3: (["x"], [0.0, 0.0]), 4: (["8"], [0.0, 0.0])}


def test_steps_do_not_depend_on_chunks_of_the_history(spark):
    rng = random.Random(9)
    rows = [(i, rng.randrange(6), rng.choice([7, 7, 7, 8]), 1, f"2024-03-01 {rng.randrange(24):02}:00:00") for i in range(300)]
    clean = clean_transactions(spark.createDataFrame(rows, TRANSACTIONS))
    steps = Counter()
    for user in (7, 8):
        bought = [p for _, _, p in sorted((t, i, p) for i, p, u, _, t in rows if u == user)]
        steps.update(zip(bought, bought[1:]))
    for chunk in (1, 2, 7, 1000):
        assert Counter(map(tuple, purchase_steps(clean, chunk).collect())) == steps
    others = {pair: n for pair, n in steps.items() if pair[0] != pair[1]}
    for r in next_products(clean, k=3).collect():
        ranked = sorted((-n, b) for (a, b), n in others.items() if a == r.product_id)
        assert (-r.times, r.next_id) == ranked[r.rank - 1]
        assert r.share == pytest.approx(r.times / -sum(n for n, _ in ranked))
