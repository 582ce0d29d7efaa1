"""Multiset comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["checkout_events", "payment_events", "topic_records", "product_catalog", "tier_discounts"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), places)
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c], 6) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i], 6) for i in idx) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql, columns=None):
    columns = columns or spark_df.columns
    got = Counter(rows_of_spark(spark_df, columns))
    want = Counter(rows_of_duck(con, sql, columns))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"e.g. missing={list(missing)[:3]} extra={list(extra)[:3]}"
    )
    return sum(want.values())
