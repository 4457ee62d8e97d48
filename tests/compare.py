"""Compare a Spark result with DuckDB SQL over the same tables, as multisets with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("sensor_records", "lake_readings", "submissions", "sensor_rules")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(got, want, context: str = "") -> None:
    assert len(got) == len(want), f"{context}: {len(got)} rows, expected {len(want)}"
    g, w = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b), f"{context}: row width {len(a)} vs {len(b)}"
        if not all(_close(x, y) for x, y in zip(a, b)):
            raise AssertionError(f"{context}: row {i} differs:\n got  {a}\n want {b}")
