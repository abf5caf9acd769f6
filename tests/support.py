"""Helpers to compare a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("daily_bars", "intraday_bars", "bar_responses", "directory_pages", "index_snapshots", "price_fixes")


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every table of ``root`` registered as a view."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        norm = []
        for v in rec:
            if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
                norm.append(None)
            elif isinstance(v, bool):
                norm.append(v)
            elif isinstance(v, (int, float)) or (hasattr(v, "dtype") and getattr(v.dtype, "kind", "") in "iuf"):
                norm.append(float(v))
            elif isinstance(v, pd.Timestamp):
                norm.append(v.to_pydatetime().replace(tzinfo=None))
            elif hasattr(v, "item") and not isinstance(v, (str, bytes)):
                norm.append(v.item())
            else:
                norm.append(v)
        rows.append(tuple(norm))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))



def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Equal as multisets of rows, with a tolerance of 1e-9 on floats."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = _normalise(actual), _normalise(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert all(_same(x, y) for x, y in zip(ra, re_)), f"row {i}: {ra} != {re_}"


def spark_rows(df) -> pd.DataFrame:
    """A Spark DataFrame collected as pandas, timestamps left naive."""
    return df.toPandas()
