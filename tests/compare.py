"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("locations", "weather_payloads", "hourly_obs", "catalog_rows", "run_log", "published_insights")


def duck(tables_dir: str, sql: str, **results) -> pd.DataFrame:
    """The query's rows over the tables of a folder and, under their names, further Spark results."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, result in results.items():
        if name in sql:
            con.register(name, result.toArrow())
    return con.execute(sql).df()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, np.datetime64):
        return _canon(pd.Timestamp(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in v)
    return v


def _rows(pdf: pd.DataFrame, columns) -> list:
    return [tuple(_canon(v) for v in rec) for rec in pdf[list(columns)].itertuples(index=False, name=None)]


def _norm_date(v):
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _sort_key(row):
    def one(v):
        if v is None:
            return (0, 0, 0.0, "")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return (1, 0, round(float(v), 6), "")
        return (1, 1, 0.0, repr(_norm_date(v)))
    return tuple(one(v) for v in row)


def _midpoint_pair(a: float, b: float) -> bool:
    """``a`` and ``b`` are the two neighbours of one rounding midpoint."""
    for scale in range(0, 6):
        unit = 10.0 ** -scale
        if abs(abs(a - b) - unit) <= unit * 1e-6:
            half = (a + b) / 2 * 10 ** scale
            return abs(abs(half - math.floor(half)) - 0.5) < 1e-6
    return False


def values_match(a, b, rel=1e-9) -> bool:
    a, b = _norm_date(a), _norm_date(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb)):
            return True
        return _midpoint_pair(fa, fb)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_match(x, y) for x, y in zip(a, b))
    return a == b


def assert_frames_match(spark_df, expected: pd.DataFrame, key=None, ordered=False, max_midpoint_share=0.05):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    g, e = _rows(got, cols), _rows(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"
    if not ordered:
        if key:
            idx = [cols.index(k) for k in key]
            kf = lambda r: _sort_key(tuple(r[i] for i in idx)) + _sort_key(r)
        else:
            kf = _sort_key
        g, e = sorted(g, key=kf), sorted(e, key=kf)
    loose = 0
    for i, (rg, re_) in enumerate(zip(g, e)):
        for c, x, y in zip(cols, rg, re_):
            assert values_match(x, y), f"row {i} column {c}: {x!r} != {y!r}\n got {rg}\n exp {re_}"
            if isinstance(x, float) and isinstance(y, float) and abs(x - y) > 1e-9 * max(1, abs(x)):
                loose += 1
    assert loose <= max(2, max_midpoint_share * len(g)), f"{loose} values differ at rounding midpoints"
    return got
