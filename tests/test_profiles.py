"""Message lateness and decode quality on small made-up broker records."""

import datetime as dt

from cartvec.operators.profiles import decode_topics, late_messages, message_decode_report, user_vocabulary_coverage
from cartvec.schemas import BROKER_RECORD

UTC = dt.timezone.utc


def _records(spark, rows):
    return spark.createDataFrame(
        [(topic, 0, i, when, 0, None, None if value is None else bytearray(value.encode())) for i, (topic, when, value) in enumerate(rows)],
        BROKER_RECORD,
    )


def test_lateness_rounds_down_and_skips_other_formats(spark):
    broker = dt.datetime(2024, 3, 1, 10, 0, 0, 500000, tzinfo=UTC)
    # Made-up purchase messages for the test.
    rows = [
        ("shop.transactions", broker, '{"timestamp": "2024-03-01 08:59:59"}'),  # 3601.5 s late: kept as 3601
        ("shop.transactions", broker, '{"timestamp": "2024-03-01 09:00:00"}'),  # 3600.5 s: not above the threshold
        ("shop.transactions", broker, '{"timestamp": "2024-03-01T08:00:00Z"}'),  # other format: skipped
        ("shop.transactions", broker, '{"timestamp": "2024-3-01 08:00:00"}'),  # not zero-padded: skipped
        ("shop.transactions", broker, '{"timestamp": 17}'),  # a number given as text "17": skipped
        ("shop.transactions", broker, "{bad"),
        ("shop.transactions", broker, None),
    ]
    got = late_messages(_records(spark, rows)).collect()
    assert [(r["offset"], r["lateness_seconds"]) for r in got] == [(0, 3601)]
    assert got[0]["event_time"] == dt.datetime(2024, 3, 1, 8, 59, 59, tzinfo=UTC).astimezone().replace(tzinfo=None)


def test_decode_report_counts_each_kind(spark):
    when = dt.datetime(2024, 3, 1, tzinfo=UTC)
    # Made-up messages for the test: complete, partial (NaN price, text id) and unreadable ones.
    rows = [
        ("shop.products", when, '{"product_id": 1, "name": "Cup", "category": "Home", "price": 2.5}'),
        ("shop.products", when, '{"product_id": 2, "name": "Cup", "category": "Home", "price": "NaN"}'),
        ("shop.products", when, "[]"),
        ("shop.users", when, '{"user_id": "3", "name": "Ana", "age": 30, "gender": "F"}'),
        ("shop.users", when, None),
        ("shop.transactions", when, '{"transaction_id": 1, "product_id": 1, "user_id": 1, "quantity": 1, "timestamp": "t"}'),
    ]
    records = _records(spark, rows)
    got = {r["topic"]: tuple(r)[1:] for r in message_decode_report(records).collect()}
    assert got == {"shop.products": (3, 1, 1, 1), "shop.users": (2, 0, 1, 1), "shop.transactions": (1, 1, 0, 0)}
    wide = {r["offset"]: r for r in decode_topics(records).collect()}
    assert wide[0]["price"] == 2.5 and wide[0]["user_id"] is None
    assert wide[3]["user_id"] is None and wide[3]["name"] == "Ana"
    assert wide[5]["timestamp"] == "t" and wide[5]["name"] is None


def test_coverage_deals_purchases_out_before_counting_them(spark):
    clean = spark.createDataFrame([(1, 10), (1, 10), (1, 11), (2, 12), (3, 10), (3, 11)], "user_id int, product_id int")
    vectors = spark.createDataFrame([("10", [1.0]), ("13", [2.0])], "word string, vector array<double>")
    covered = user_vocabulary_coverage(clean, vectors)
    assert sorted(map(tuple, covered.collect())) == [(1, 3, 2, 2), (2, 1, 0, 1), (3, 2, 1, 2)]
    plan = covered._jdf.queryExecution().sparkPlan().toString().splitlines()
    lowest = max(i for i, line in enumerate(plan) if "Aggregate(keys=[user_id" in line and "token" in line.split("]")[0])
    assert "Exchange" in plan[lowest + 1]
