"""Streaming jobs: results over files landing in several runs equal the batch answer."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from fundcast.sources.tables import SCHEMAS, stream_table
from fundcast.streaming.candles import run_minute_bars_daily, stream_minute_bars_daily


def _land(df, folder: str, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_stage_{name}")
    spark = df.sparkSession
    spark.read.parquet(f"{folder}/_stage_{name}").coalesce(1).write.mode("append").parquet(folder)


def _usable(fetches) -> pd.DataFrame:
    """Usable fetches by the scheme that the body names, those without a NAV included."""
    bodies = fetches.filter("http_status = 200").select("fetch_id", "body").toPandas()
    named = []
    for fetch, body in zip(bodies["fetch_id"], bodies["body"]):
        try:
            parsed = json.loads(body)
            if isinstance(parsed["meta"]["scheme_code"], int) and isinstance(parsed["data"], list):
                named.append((fetch, parsed["meta"]["scheme_code"]))
        except (KeyError, TypeError, ValueError):
            continue
    return pd.DataFrame(named, columns=["fetch_id", "scheme_code"])


def _latest_nav_brute_force(rows: pd.DataFrame, usable: pd.DataFrame) -> pd.DataFrame:
    counts = usable.groupby("scheme_code")["fetch_id"].nunique().rename("fetches")
    dated = rows.dropna(subset=["nav_date", "nav"])
    best = dated.sort_values(["scheme_code", "nav_date", "fetched_at", "fetch_id"]).groupby("scheme_code").tail(1)
    out = best.set_index("scheme_code")[["nav_date", "nav", "fetched_at"]].join(counts, how="left")
    out = out.rename(columns={"nav_date": "last_nav_date", "nav": "last_nav"}).reset_index()
    return out[["scheme_code", "last_nav_date", "last_nav", "fetched_at", "fetches"]]


def _minute(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["price_candles"])


def test_minute_bars_copies_nulls_and_late_bars(spark, scratch):
    t0 = dt.datetime(2024, 5, 2, 3, 45)  # 09:15 exchange time
    rf1, rf2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)
    m = dt.timedelta(minutes=1)

    def bar(ts, rf, o, h, lo, c, v):
        return (9, "minute", rf, rf + dt.timedelta(days=1), ts, o, h, lo, c, v)

    first = [bar(t0, rf1, 10.0, 11.0, 9.5, 10.5, 100), bar(t0 + m, rf1, 10.5, 12.0, None, 11.0, None),
             bar(t0 + m, rf1, 10.5, 12.0, None, 11.0, None),
             (9, "day", rf1, rf2, t0, 1.0, 1.0, 1.0, 1.0, 1)]
    # Late bars: an earlier minute of the same day, a copy from a later window, and a bar after midnight local time.
    second = [bar(t0 - m, rf2, None, 10.2, 9.0, 9.9, 5), bar(t0 + m, rf2, 10.6, 12.5, 10.1, 11.2, 7),
              bar(dt.datetime(2024, 5, 2, 18, 31), rf2, 20.0, 20.0, 20.0, 20.0, None)]
    landing, root = f"{scratch}/price_candles.parquet", f"{scratch}/daily"
    _land(_minute(spark, first), landing, "a")
    after_first = {(r.instrument_token, r.trade_date): r for r in run_minute_bars_daily(stream_table(spark, scratch, "price_candles"), root).collect()}
    assert after_first[(9, dt.date(2024, 5, 2))].bars == 2
    _land(_minute(spark, second), landing, "b")
    got = {r.trade_date: r for r in run_minute_bars_daily(stream_table(spark, scratch, "price_candles"), root).collect()}
    day = got[dt.date(2024, 5, 2)]
    assert (day.bars, day.open, day.high, day.low, day.close, day.volume) == (3, None, 12.5, 9.0, 11.2, 112)
    assert day.first_ts == t0 - m and day.last_ts == t0 + m
    nxt = got[dt.date(2024, 5, 3)]
    assert (nxt.bars, nxt.volume, nxt.open) == (1, 0, 20.0)
