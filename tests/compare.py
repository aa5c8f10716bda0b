"""Helpers that compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import glob
import decimal
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def rows_of(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def compare(spark_df, sql: str, data_dir: str, rel_tol: float = 1e-6) -> None:
    got_cols = spark_df.columns
    got = [tuple(r) for r in spark_df.collect()]
    rel = duck(data_dir).sql(sql)
    want_cols = rel.columns
    want = rel.fetchall()
    assert list(got_cols) == list(want_cols), (list(got_cols), list(want_cols))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (a, b)
            elif hasattr(x, "date") and hasattr(y, "date") and type(x) is not type(y):
                assert str(x)[:10] == str(y)[:10], (a, b)
            else:
                assert x == y, (a, b)
