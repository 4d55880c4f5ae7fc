"""The as-of join against a plain search."""

import datetime as dt
import random

import pytest

from cartvec.operators.asof import latest_before

START = dt.datetime(2024, 3, 1)


@pytest.mark.parametrize("span_seconds", [60, 3600, 10**6])
def test_each_row_takes_the_latest_fact(spark, span_seconds):
    rng = random.Random(6)
    facts = {(rng.choice([1, 2, 9]), rng.randrange(10_000)): i for i in range(60)}
    facts[3, 50] = None
    # Product 1 holds most rows; 4 has no facts; equal rows stay.
    rows = [(rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice([None, *range(0, 10_000, 7)])) for _ in range(800)]
    rows += [(k, s) for k, s in facts] + [(1, 77)] * 3
    at = lambda s: None if s is None else START + dt.timedelta(seconds=s)
    left = spark.createDataFrame([(k, at(s), s) for k, s in rows], "key int, at timestamp, seconds int")
    right = spark.createDataFrame([(k, at(s), v) for (k, s), v in facts.items()] + [(None, START, -1), (1, None, -1)], "key int, at timestamp, value int")

    def by_hand(key, second):
        earlier = [(s, v) for (k, s), v in facts.items() if k == key and second is not None and s <= second]
        return max(earlier)[1] if earlier else "none"

    got = [(r.key, r.seconds, "none" if r.fact is None else r.fact.value) for r in latest_before(left, right, "key", "at", "fact", span_seconds).collect()]
    assert sorted(map(str, got)) == sorted(str((k, s, by_hand(k, s))) for k, s in rows)
    assert latest_before(left, right.limit(0), "key", "at", "fact").where("fact is null").count() == len(rows)
    assert latest_before(left.limit(0), right, "key", "at", "fact").count() == 0
