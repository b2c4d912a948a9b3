"""Comparing a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "samples", "images", "coeffs", "decoded", "arrays", "requests", "units", "codestreams", "container_pages",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.asDict().items()))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalise(rows, columns: list[str], digits: int = 6) -> list[tuple]:
    out = []
    for r in rows:
        if hasattr(r, "asDict"):
            d = r.asDict()
            out.append(tuple(_norm(d[c], digits) for c in columns))
        else:
            out.append(tuple(_norm(x, digits) for x in r))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def assert_same(spark_df, root: str, sql: str, digits: int = 6) -> int:
    """Assert that ``spark_df`` and ``sql`` return the same rows; returns the row count."""
    cols, expected = duckdb_rows(root, sql)
    got = spark_df.collect()
    a = normalise(got, cols, digits)
    b = normalise(expected, cols, digits)
    if a != b:
        sa, sb = set(a), set(b)
        only_spark = [r for r in a if r not in sb][:5]
        only_sql = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"results differ: spark {len(a)} rows, sql {len(b)} rows\n"
            f"only in spark: {only_spark}\nonly in sql: {only_sql}"
        )
    return len(a)
