"""Run reference SQL in DuckDB over a table folder and compare with a Spark result."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf, columns: list[str]) -> list[tuple]:
    recs = [tuple(_norm(getattr(r, c)) for c in columns) for r in sdf.select(*columns).collect()]
    return sorted(recs, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(sdf, root: str, sql: str):
    columns = sdf.columns
    expected = rows(duck(root, sql), columns)
    got = spark_rows(sdf, columns)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    for a, b in zip(got, expected):
        assert a == b, f"{a} != {b}"
