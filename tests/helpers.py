"""Shared test helpers: compare a Spark result with DuckDB over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb


def duckdb_rows(sql: str, tables_dir: str, names=("bronze_lines", "topic_messages", "topic_schemas")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def _norm(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def as_bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_bag(spark_df, sql, tables_dir, names=("bronze_lines", "topic_messages", "topic_schemas")):
    got = as_bag(tuple(r) for r in spark_df.collect())
    want = as_bag(duckdb_rows(sql, tables_dir, names))
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
