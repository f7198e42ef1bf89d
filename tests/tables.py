"""Test table folders, DuckDB over them, and a comparison of result rows."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from riskloom.sources.schemas import RAW_TABLES


def table_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in (*RAW_TABLES, "application_dates"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.sql(sql).df()


def _missing(x) -> bool:
    return x is None or x is pd.NA or (isinstance(x, float) and math.isnan(x))


def differences(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-9, limit: int = 5) -> list:
    """Differences between two frames compared as sorted row sets (numbers within ``tol``)."""
    if sorted(got.columns) != sorted(want.columns):
        return [("columns", sorted(got.columns), sorted(want.columns))]
    if len(got) != len(want):
        return [("rows", len(got), len(want))]
    cols = sorted(got.columns)

    def prep(df):
        df = df[cols].copy()
        for c in cols:
            df[c] = df[c].map(lambda v: None if _missing(v) else (round(float(v), 6) if isinstance(v, float) else v))
        return df.sort_values(cols, na_position="last", key=lambda s: s.map(repr)).reset_index(drop=True)

    a, b = prep(got), prep(want)
    out = []
    for c in cols:
        for i, (x, y) in enumerate(zip(a[c], b[c])):
            if _missing(x) or _missing(y):
                if _missing(x) != _missing(y):
                    out.append((c, i, x, y))
            elif isinstance(x, (int, float)) and not isinstance(x, bool) and not isinstance(y, (str, bool)):
                if abs(float(x) - float(y)) > tol * max(1.0, abs(float(y))) + 1e-6:
                    out.append((c, i, x, y))
            elif x != y:
                out.append((c, i, x, y))
            if len(out) >= limit:
                return out
    return out
