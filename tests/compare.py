"""Comparing a Spark result with a DuckDB statement over the same landing tables."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import duckdb

TABLES = ("crm_feed", "acme_feed", "rapid_feed", "crm_before", "acme_before", "feed_files", "refresh_runs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(data_dir: str, sql: str) -> tuple[list[str], Counter]:
    con = duck(data_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_norm(v) for v in r) for r in cur.fetchall())


def assert_same_rows(df, data_dir: str, sql: str) -> None:
    names, expected = duck_rows(data_dir, sql)
    assert list(df.columns) == names, (df.columns, names)
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
