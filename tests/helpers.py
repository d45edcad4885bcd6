"""Comparison helpers for tests: Spark results against DuckDB results and pandas frames."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["scheme_catalog", "broker_funds", "nav_fetches", "instrument_master", "price_candles",
          "commodity_prices", "macro_observations"]


def duckdb_query(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the input tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def norm(v):
    """A comparable scalar: NULL-likes to None, numpy scalars to Python, times to naive UTC Timestamps."""
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if isinstance(v, (dt.datetime, dt.date)):
        return norm(pd.Timestamp(v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return norm(v.item())
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], rel: float = 1e-9) -> None:
    """Same columns, same keys and, per key, the same values (floats within ``rel``)."""
    cols = list(expected.columns)
    assert sorted(actual.columns) == sorted(cols), (list(actual.columns), cols)
    a = {tuple(norm(r[k]) for k in key): r for r in actual[cols].to_dict("records")}
    e = {tuple(norm(r[k]) for k in key): r for r in expected[cols].to_dict("records")}
    assert len(a) == len(actual), "duplicate keys in the result"
    assert set(a) == set(e), (sorted(set(a) - set(e))[:5], sorted(set(e) - set(a))[:5])
    for k, row in e.items():
        got = a[k]
        for c in cols:
            x, y = norm(got[c]), norm(row[c])
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (k, c, x, y)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (k, c, x, y)
            else:
                assert x == y, (k, c, x, y)
