"""Batch upsert stores: any batching, order, rerun or restart ends in the one-pass result."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from fundcast.plans import market
from fundcast.sources.tables import read_table
from fundcast.streaming.candles import CloseStore, candle_close_upsert

from helpers import assert_same_rows


def _bars(spark, rows):
    schema = ("instrument_token bigint, interval string, request_from date, request_to date, candle_ts timestamp, "
              "open double, high double, low double, close double, volume bigint")
    return spark.createDataFrame(rows, schema)


def test_close_store_later_window_wins_in_any_order(spark, scratch):
    ts = dt.datetime(2024, 1, 2, 3, 45)
    early = [(1, "day", dt.date(2019, 1, 1), dt.date(2024, 1, 2), ts, 1.0, 2.0, 0.5, 1.5, 10)]
    late = [(1, "day", dt.date(2024, 1, 2), dt.date(2029, 1, 1), ts, 1.1, 2.1, 0.6, None, 11),
            (2, "day", dt.date(2024, 1, 2), dt.date(2029, 1, 1), ts, 3.0, 3.0, 3.0, 0.0, None)]
    for root, batches in (("a", [late, early]), ("b", [early, late])):
        for batch in batches:
            assert CloseStore(spark, f"{scratch}/{root}").merge(_bars(spark, batch))
            assert not CloseStore(spark, f"{scratch}/{root}").merge(_bars(spark, batch))
        out = {r["instrument_token"]: r for r in CloseStore(spark, f"{scratch}/{root}").read().collect()}
        assert out[1]["close"] is None and out[1]["volume"] == 11
        assert out[2]["close"] == 0.0


def test_bars_that_land_later_in_a_known_window_are_merged(spark, scratch):
    window = dt.date(2020, 1, 1), dt.date(2024, 12, 31)
    bars = [(t, "day", *window, dt.datetime(2024, m, 2, 3, 45), 1.0, 1.0, 1.0, float(m), 1) for t in (1, 2) for m in (1, 2, 3)]
    for landed in (bars[:1], bars[:4], bars):
        _bars(spark, landed).write.mode("overwrite").parquet(f"{scratch}/price_candles.parquet")
        stored = candle_close_upsert(spark, scratch, f"{scratch}/closes").collect()
        assert {(r.instrument_token, r.trade_date.month, r.close) for r in stored} == {(b[0], b[4].month, b[8]) for b in landed}
    # Only what changed was merged again.
    assert spark.read.parquet(f"{scratch}/closes/rows").count() == 1 + 4 + 3


def test_close_store_resumes_after_stop_before_record(spark, scratch, small_dir):
    candles = read_table(spark, small_dir, "price_candles")
    store = CloseStore(spark, f"{scratch}/closes")
    store.merge(candles.filter(F.year("candle_ts") < 2025))
    # A stop after writing a batch's rows but before its record: the rows are there already.
    store.table.read().limit(100).write.mode("append").parquet(f"{scratch}/closes/rows")
    restarted = CloseStore(spark, f"{scratch}/closes")
    assert restarted.merge(candles)
    assert not restarted.merge(candles)
    expected = market.stitch_daily_closes(spark, small_dir).toPandas()
    assert_same_rows(restarted.read().toPandas(), expected, ["instrument_token", "trade_date"])
