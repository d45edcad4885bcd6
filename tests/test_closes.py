"""Closes from landed price responses, against a plain reading of the same bodies."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from fundcast.plans import closes


def _expected(rows, key, items):
    latest = {}
    for r in sorted(rows, key=lambda r: (r.fetched_at, r.fetch_id)):
        try:
            found = items(json.loads(r.body)) if r.http_status == 200 else []
        except (KeyError, TypeError, ValueError):
            found = []
        for day, close in found or []:
            latest[r[key], dt.date.fromisoformat(day[:10])] = (None if close is None else float(close), r.fetch_id)
    return latest


def _columns(body):
    return zip(body["date"], body["closing_value"]) if len(body["date"]) == len(body["closing_value"]) else []


@pytest.mark.parametrize("job,table,key,items", [
    (closes.candles_to_closes, "candle_fetches", "instrument_token", lambda b: [(c[0], c[4]) for c in b["data"]["candles"]]),
    (closes.columnar_to_closes, "series_fetches", "ticker", _columns),
])
def test_latest_response_decides(spark, tiny_dir, job, table, key, items):
    fetches = spark.read.parquet(f"{tiny_dir}/{table}.parquet")
    rows = fetches.filter("interval = 'day'").collect() if "interval" in fetches.columns else fetches.collect()
    got = job(spark, tiny_dir).collect()
    assert {(r[key], r.trade_date): (r.close, r.fetch_id) for r in got} == _expected(rows, key, items)
    assert len({(r[key], r.trade_date) for r in got}) == len(got) > 0
