"""Comparing a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def normalize(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return int(value.timestamp() * 1_000_000)
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value.asDict().values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "__float__") and not isinstance(value, (int, bool)):
        return normalize(float(value), digits)
    return value


def difference(spark_result, duck_result, digits: int = 6) -> tuple[Counter, Counter]:
    """(rows only in Spark, rows only in DuckDB) after normalising values; columns are matched by name."""
    s_cols, s_rows = spark_result
    d_cols, d_rows = duck_result
    index = [d_cols.index(c) for c in s_cols]
    left = Counter(tuple(normalize(v, digits) for v in row) for row in s_rows)
    right = Counter(tuple(normalize(row[i], digits) for i in index) for row in d_rows)
    return left - right, right - left
