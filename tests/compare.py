"""Order-insensitive comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["quote_ticks", "tick_landing", "tick_messages", "post_drafts", "post_envelopes", "post_messages",
          "sentiment_training", "sector_members", "corporate_actions", "stock_aliases"]


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, digits: int = 10):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def spark_rows(df, digits: int = 10) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(norm(r[c], digits) for c in cols) for r in df.collect())


def duck_rows(con, sql: str, cols: list[str], digits: int = 10) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in cols]
    return Counter(tuple(norm(row[i], digits) for i in idx) for row in rel.fetchall())


def diff(spark_df, con, sql: str, digits: int = 10) -> str | None:
    """None when equal as multisets; otherwise a short description of the difference."""
    cols, got = spark_rows(spark_df, digits)
    want = duck_rows(con, sql, cols, digits)
    if got == want:
        return None
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return (f"spark rows {sum(got.values())} vs sql rows {sum(want.values())}; "
            f"only in spark: {extra}; only in sql: {missing}")
