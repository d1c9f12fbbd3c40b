"""Compare a Spark result with the same question asked of DuckDB in SQL."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6) if not math.isnan(v) else float("inf")))
        elif isinstance(v, tuple):
            out.append((2, str(v)))
        else:
            out.append((1, v) if isinstance(v, (int, bool)) else (3, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-7, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, tuple) or isinstance(b, tuple):
            return a == b
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= max(abs_, rel * max(abs(fa), abs(fb)))
    return a == b


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_over(root)
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df: DataFrame, root: str, sql: str, ordered: bool = False, rel: float = 1e-7) -> None:
    """Spark's rows equal DuckDB's rows, as a bag (or a list when ``ordered``)."""
    cols, expected = sql_rows(root, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of(df)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    if not ordered:
        got = sorted(got, key=_key)
        expected = sorted(expected, key=_key)
    for i, (g, e) in enumerate(zip(got, expected)):
        ok = len(g) == len(e) and all(_close(a, b, rel=rel) for a, b in zip(g, e))
        assert ok, f"row {i}: got {g}, expected {e}"
