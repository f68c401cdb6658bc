"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ret_sample", "ret_feed", "mkt_ind", "char_lists")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.isfile(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _scalar(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return int((v - datetime.datetime(1970, 1, 1)) // datetime.timedelta(microseconds=1))
    if isinstance(v, datetime.date):
        return int((v - datetime.date(1970, 1, 1)).days) * 86_400_000_000
    return v


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif s.dtype == object:
            out[c] = s.map(_scalar)
    return out


def _sort_key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (1, "")
    if isinstance(v, float):
        return (0, f"{round(v, 6):+.6e}")
    return (0, str(v))


def _close(a, b, rel=1e-7, abs_=1e-9) -> bool:
    na = a is None or (isinstance(a, float) and math.isnan(a))
    nb = b is None or (isinstance(b, float) and math.isnan(b))
    if na or nb:
        return na and nb
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False, key: list[str] | None = None,
                order_by: list[str] | None = None):
    """Equal as multisets (doubles within tolerance); ``order_by`` also checks the result's order."""
    got = _normalize(spark_df.toPandas())
    if order_by:
        keys = [tuple(r) for r in got[order_by].itertuples(index=False)]
        assert keys == sorted(keys), f"result is not ordered by {order_by}"
    exp = _normalize(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"rows: got {len(got)}, expected {len(exp)}"
    cols = list(got.columns)
    g = [tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NA else v for v in r)
         for r in got.astype(object).where(got.notna(), None).itertuples(index=False)]
    e = [tuple(None if (isinstance(v, float) and math.isnan(v)) or v is pd.NA else v for v in r)
         for r in exp.astype(object).where(exp.notna(), None).itertuples(index=False)]
    if not ordered:
        idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
        g.sort(key=lambda r: [_sort_key(r[i]) for i in idx] + [_sort_key(v) for v in r])
        e.sort(key=lambda r: [_sort_key(r[i]) for i in idx] + [_sort_key(v) for v in r])
    for i, (rg, re_) in enumerate(zip(g, e)):
        for c, a, b in zip(cols, rg, re_):
            assert _close(a, b), f"row {i} column {c}: got {a!r}, expected {b!r}\n got {rg}\n exp {re_}"
