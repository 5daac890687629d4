"""Shared test helpers: comparing a Spark result with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6) if isinstance(x, float) else x)
                 for x in row)


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(sql: str, tables_dir: str, tables) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    rows = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    return cols, rows


def assert_rows_equal(got, want, rel=1e-9, abs_tol=1e-9):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got = sorted(got, key=_key)
    want = sorted(want, key=_key)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, f"{g} != {w}"
                assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), f"{g} != {w}"
            else:
                assert a == b, f"{g} != {w}"


def assert_matches_sql(df, sql: str, tables_dir: str, tables, rel=1e-9, abs_tol=1e-9):
    cols, want = duck_rows(sql, tables_dir, tables)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    assert_rows_equal(spark_rows(df), want, rel=rel, abs_tol=abs_tol)
