"""Comparison of a Spark result with the reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("track_points", "flight_headers", "flight_events", "iff_lines", "waypoints")


def data_dir(scale: str) -> str:
    """Folder of one scale (sf0.001, sf0.01, sf0.1, or odd) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con


def _canon_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_canon_value(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_canon_value(x) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon_value(x) for x in v)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    cols = list(pdf.columns)
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_canon_value(v) for v in rec))
    return cols, out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) if not isinstance(v, tuple)
                 else (False, "t", str(v)) for v in row)


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key: list[str] | None = None):
    """Same columns, same row multiset (doubles within 1e-9 relative)."""
    assert list(spark_pdf.columns) == list(duck_pdf.columns), (list(spark_pdf.columns), list(duck_pdf.columns))
    assert len(spark_pdf) == len(duck_pdf), (len(spark_pdf), len(duck_pdf))
    cols, a = rows_of(spark_pdf)
    _, b = rows_of(duck_pdf)
    if key:
        idx = [cols.index(k) for k in key]
        kf = lambda r: tuple((r[i] is None, str(r[i])) for i in idx)
    else:
        kf = _sort_key
    a.sort(key=kf)
    b.sort(key=kf)
    for ra, rb in zip(a, b):
        assert all(_close(x, y) for x, y in zip(ra, rb)), f"\nspark:  {ra}\nduckdb: {rb}"
