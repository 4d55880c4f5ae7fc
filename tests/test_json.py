"""Decoding and encoding of message payloads."""

import math

from pyspark.sql import functions as F

from cartvec.functions.json import decode, encode, integral_json_number
from cartvec.schemas import PRODUCTS, TRANSACTIONS, USERS
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType()), T.StructField("p", T.FloatType())])


def test_decode_cases(spark):
    cases = [
        ('{"a":1,"b":"x","p":19.99}', (1, "x", 19.99)),
        ('{"a":"7","b":"x","p":1}', (None, "x", 1.0)),
        ('{"a":1.5,"b":5}', (None, "5", None)),
        ('{"a":3000000000,"b":"x"}', (None, "x", None)),
        ('{"a":1,"z":9}', (1, None, None)),
        ('{"a":2,"b":"x","p":"NaN"}', (2, "x", "nan")),
        ("{bad", (None, None, None)),
        ("{}", (None, None, None)),
        ("null", (None, None, None)),
        ('[{"a":1}]', (None, None, None)),
        ("", (None, None, None)),
        (None, (None, None, None)),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, value string")
    got = {r["i"]: r for r in decode(df, SCHEMA, keep=["i"]).collect()}
    for i, (_, expected) in enumerate(cases):
        row = got[i]
        assert row["a"] == expected[0]
        assert row["b"] == expected[1]
        if expected[2] == "nan":
            assert math.isnan(row["p"])
        elif expected[2] is None:
            assert row["p"] is None
        else:
            assert abs(row["p"] - expected[2]) < 1e-4


def test_decode_reads_binary_payloads(spark):
    df = spark.createDataFrame([(bytearray(b'{"user_id": 5, "name": "Ana", "age": 30, "gender": "F"}'),)], "value binary")
    row = decode(df, USERS).first()
    assert tuple(row) == (5, "Ana", 30, "F")


def test_encode_omits_nulls_and_escapes_only_what_json_needs(spark):
    # Made-up rows for the test: a name with quote, backslash, newline, a control character and accents.
    rows = [(1, 'a"b\\c\n\u0001é/', 30, None), (None, None, None, None)]
    df = spark.createDataFrame(rows, USERS)
    values = [r["value"] for r in encode(df).collect()]
    assert values[0] == '{"user_id":1,"name":"a\\"b\\\\c\\n\\u0001é/","age":30}'
    assert values[1] == "{}"


def test_encode_floats_shortest_and_nan_as_text(spark):
    df = spark.createDataFrame([(1, "n", "c", 45.18), (2, "n", "c", float("nan")), (3, "n", "c", 0.0), (4, "n", "c", -3.5)], PRODUCTS)
    values = [r["value"] for r in encode(df).orderBy("value").collect()]
    assert '{"product_id":1,"name":"n","category":"c","price":45.18}' in values
    assert '{"product_id":2,"name":"n","category":"c","price":"NaN"}' in values
    assert '{"product_id":3,"name":"n","category":"c","price":0.0}' in values
    assert '{"product_id":4,"name":"n","category":"c","price":-3.5}' in values


def test_encode_then_decode_gives_back_the_row(spark):
    rows = [(7, 10, 3, None, "2024-06-01 10:00:00"), (None, None, None, None, None), (0, 1, 2, 3, "")]
    df = spark.createDataFrame(rows, TRANSACTIONS)
    back = decode(encode(df), TRANSACTIONS)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_integral_json_number(spark):
    bodies = [
        ('{"user_id": 7}', 7),
        ('{"user_id": 7.0}', 7),
        (' { "user_id" : 12 }\n', 12),
        ('{"user_id": 7, "extra": true}', 7),
        ('{"user_id": "7"}', None),
        ('{"user_id": null}', None),
        ('{"uid": 7}', None),
        ('{"user_id": 7.5}', None),
        ('{"user_id": true}', None),
        ('{"user_id": ', None),
        ('{"user_id": 7} trailing', None),
        ('{"user_id": 7}}', None),
        ('{"user_id": 7}]', None),
        ('{"user_id": 7}, {"user_id": 8}', None),
        ('{"user_id": 7, "nested": [{"a": 1}, "}"]}', 7),
        ("[7]", None),
        ("7", None),
        ('{"user_id": "NaN"}', None),
        ('{"user_id": 9007199254740993}', 9007199254740993),
        (None, None),
    ]
    df = spark.createDataFrame(bodies, "body string, expected long")
    got = df.select("expected", integral_json_number(F.col("body")).alias("got")).collect()
    for row in got:
        assert row["got"] == row["expected"]
