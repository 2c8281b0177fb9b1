"""Helpers to compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

from datetime import date, datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["order_lines", "products", "shipping_modes"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, date) and not isinstance(v, datetime):
        return datetime(v.year, v.month, v.day)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is None else "", x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def close(a, b, rel=1e-7, abs_=1e-7) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= max(abs_, rel * max(abs(a), abs(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, data_dir: str, sql: str, key: list[str] | None = None, rel: float = 1e-7) -> None:
    got = spark_df.toPandas()
    exp = duckdb_result(data_dir, sql)
    assert list(got.columns) == list(exp.columns) or sorted(got.columns) == sorted(exp.columns), (
        list(got.columns), list(exp.columns))
    cols = list(got.columns)
    assert len(got) == len(exp), (len(got), len(exp))
    order = key or cols
    g = sorted((tuple(_norm(v) for v in r) for r in got[cols].itertuples(index=False, name=None)),
               key=lambda r: tuple((r[cols.index(k)] is None, str(r[cols.index(k)])) for k in order))
    e = sorted((tuple(_norm(v) for v in r) for r in exp[cols].itertuples(index=False, name=None)),
               key=lambda r: tuple((r[cols.index(k)] is None, str(r[cols.index(k)])) for k in order))
    for rg, re_ in zip(g, e):
        for c, x, y in zip(cols, rg, re_):
            assert close(x, y, rel), (c, rg, re_)
