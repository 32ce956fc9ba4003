"""Helpers for comparing a query's DataFrame with reference SQL run by DuckDB.

Used by the test suite; importing it does not import DuckDB until a comparison runs.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import pandas as pd
from pyspark.sql import DataFrame


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    """Run ``sql`` with every Parquet table of ``tables_dir`` registered as a view."""
    import duckdb

    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x, digits)) for k, x in v.items())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, bool):
        return v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalised_rows(frame: pd.DataFrame, digits: int = 6) -> list[tuple]:
    rows = []
    for rec in frame.astype(object).itertuples(index=False, name=None):
        rows.append(tuple(_norm(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or v is pd.NA else v, digits) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, repr(x)) for x in r))


def spark_frame(df: DataFrame) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=False) for r in rows], columns=df.columns)


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str, digits: int = 6) -> None:
    """Assert that ``df`` and the DuckDB result of ``sql`` hold the same multiset of rows."""
    expected = duckdb_frame(sql, tables_dir)
    actual = spark_frame(df)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = normalised_rows(actual, digits), normalised_rows(expected, digits)
    if a != e:
        missing = [r for r in e if r not in a][:5]
        extra = [r for r in a if r not in e][:5]
        raise AssertionError(f"rows differ: {len(a)} vs {len(e)}; missing {missing}; unexpected {extra}")
