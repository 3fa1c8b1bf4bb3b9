"""Compare a Spark result with a DuckDB result of specification SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["outcome_snapshots", "outcome_pages", "listing_csv", "listing_topic", "city_states", "make_models", "topic_checkpoints", "outcome_feeds"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        return "nan" if math.isnan(f) else f
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _leaves(v):
    if isinstance(v, tuple):
        for x in v:
            yield from _leaves(x)
    else:
        yield v


def _key(row):
    """Sort key: exact leaves first, then floats rounded to 6 significant digits; None first."""
    exact, approx = [], []
    for v in _leaves(row):
        if isinstance(v, float):
            approx.append(float(f"{v:.6g}"))
        else:
            exact.append((0, "", "") if v is None else (1, type(v).__name__, v))
    return tuple(exact), tuple(approx)


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def diff(spark_rows: list, duck_rows: list, limit: int = 5):
    """Rows that differ, pairing rows in sorted order; floats compare with a relative tolerance."""
    if len(spark_rows) != len(duck_rows):
        s, d = set(spark_rows), set(duck_rows)
        return [r for r in spark_rows if r not in d][:limit] or [len(spark_rows)], \
            [r for r in duck_rows if r not in s][:limit] or [len(duck_rows)]
    bad = [(a, b) for a, b in zip(spark_rows, duck_rows) if not _close(a, b)]
    return [a for a, _ in bad[:limit]], [b for _, b in bad[:limit]]
