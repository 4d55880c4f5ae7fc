"""Jobs without a SQL statement, checked by laws over the sf0.01 tables."""

import json
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartvec.functions.json import decode
from cartvec.plans import cleaning, messages, recommend
from cartvec.schemas import PRODUCTS, TOPIC_SCHEMAS, TRANSACTIONS, USERS
from cartvec.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


def _python_decode(topic, value):
    """Decode one payload by the declared-schema rules, with Python's json module."""
    schema = TOPIC_SCHEMAS.get(topic)
    names = [f.name for f in schema.fields] if schema else []
    try:
        obj = json.loads(bytes(value).decode("utf-8")) if value is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {n: None for n in names}
    out = {}
    for f in schema.fields:
        v = obj.get(f.name)
        kind = f.dataType.typeName()
        if kind == "integer":
            out[f.name] = v if isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31 else None
        elif kind == "string":
            out[f.name] = v if isinstance(v, str) else (json.dumps(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else (None if v is None else json.dumps(v)))
        elif kind == "float":
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                out[f.name] = float(np.float32(v))
            elif v == "NaN":
                out[f.name] = "nan"
            else:
                out[f.name] = None
    return out


def test_decode_messages_matches_a_plain_reading(spark, tables):
    got = {(r["topic"], r["partition"], r["offset"]): r.asDict() for r in messages.decode_messages(spark, tables).collect()}
    raw = read_table(spark, tables, "topic_messages").collect()
    assert len(got) == len(raw)
    for m in raw:
        row = got[(m["topic"], m["partition"], m["offset"])]
        for name, expected in _python_decode(m["topic"], m["value"]).items():
            value = row[name]
            if expected == "nan":
                assert math.isnan(value)
            elif isinstance(expected, float):
                assert value == pytest.approx(expected, rel=1e-6)
            else:
                assert value == expected, (m["value"], name)


def test_decode_report_adds_up(spark, tables):
    for r in messages.message_decode_report(spark, tables).collect():
        assert r["complete"] + r["partial"] + r["unreadable"] == r["messages"]


@pytest.mark.parametrize("job, table, schema", [
    (messages.publish_purchase_messages, "purchase_log", TRANSACTIONS),
    (messages.publish_user_messages, "user_records", USERS),
    (messages.publish_product_messages, "product_records", PRODUCTS),
])
def test_publish_round_trips(spark, tables, job, table, schema):
    published = job(spark, tables)
    back = decode(published, schema).select([F.col(f.name) for f in schema.fields])
    original = read_table(spark, tables, table).select([f.name for f in schema.fields])
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0
    if schema is not PRODUCTS:  # float text differs between engines; the round trip above covers prices
        for r in published.collect():
            obj = json.loads(r["value"])
            assert r["value"] == json.dumps(obj, separators=(",", ":"), ensure_ascii=False)


def cleaning_histories(spark, tables):
    return [r["products"] for r in cleaning.purchase_histories(spark, tables).collect()]


@pytest.mark.parametrize("exact, approx, key, item", [
    (recommend.recommend_saved_users, recommend.approx_recommend_all_users, "user_id", "product_id"),
    (recommend.similar_products, recommend.approx_similar_products, "product_id", "similar_id"),
])
def test_approximate_jobs_keep_most_exact_pairs(spark, tables, exact, approx, key, item):
    truth = exact(spark, tables).toPandas()
    got = approx(spark, tables).toPandas()
    assert len(got) == len(truth)
    assert got.groupby(key).size().sort_index().equals(truth.groupby(key).size().sort_index())
    cut = truth.groupby(key)["similarity"].min().rename("cut")
    merged = got.merge(cut, left_on=key, right_index=True)
    assert (merged["similarity"] >= merged["cut"] - 1e-9).mean() >= 0.9
    ordered = got.sort_values([key, "rank"])
    assert ordered.groupby(key)["similarity"].apply(lambda s: bool((s.diff().fillna(0) <= 1e-12).all())).all()
    if item == "similar_id":
        assert (got["product_id"] != got["similar_id"]).all()
