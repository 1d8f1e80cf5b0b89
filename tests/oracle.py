"""Compare a Spark result with a DuckDB statement over the same stored tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["feed_messages", "feed_responses", "fetch_ranges", "event_catalog", "recorded_responses"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df) -> list[tuple]:
    return normalized([tuple(r) for r in df.collect()])


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duck(data_dir)
    try:
        return normalized(con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same(df, data_dir: str, sql: str) -> None:
    got = spark_rows(df)
    want = duck_rows(data_dir, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i} differs:\n spark {a}\n duck  {b}"
