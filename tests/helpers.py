"""Comparison helpers for the tests."""

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("accounts", "product_events", "account_upload", "event_upload"):
        if not os.path.exists(os.path.join(data_dir, name + ".parquet")):
            continue
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_pydatetime()
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for _, r in df.iterrows()]


def _close(a, b, tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (dt.date, dt.datetime)) and isinstance(b, (dt.date, dt.datetime)) and type(a) is not type(b):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _sort_text(x) -> str:
    if isinstance(x, float):
        return f"{x:.6f}"
    if isinstance(x, dt.datetime) and x.time() == dt.time(0):
        return x.date().isoformat()
    if isinstance(x, dt.date):
        return x.isoformat()
    return str(x)


def _sort_key(row):
    return tuple((x is None, _sort_text(x)) for x in row)


def assert_same_rows(spark_df: pd.DataFrame, ref_df: pd.DataFrame, ordered: bool = False, tol: float = 1e-6):
    cols = list(spark_df.columns)
    assert sorted(cols) == sorted(ref_df.columns), (cols, list(ref_df.columns))
    left = rows_of(spark_df, cols)
    right = rows_of(ref_df, cols)
    assert len(left) == len(right), (len(left), len(right))
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for a, b in zip(left, right):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), (a, b)
