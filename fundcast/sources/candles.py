"""Broker price bars: request planning, stitching of chunked responses, instrument lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.functions.dates import local_date
from fundcast.operators.relational import latest_by, order_key

BAR_COLUMNS = ["open", "high", "low", "close", "volume"]
DEFAULT_INDICES = ["MKT 50", "MKT BANK", "MKT MIDCAP 100"]


def with_trade_date(candles: DataFrame) -> DataFrame:
    """Add the exchange-local calendar date (UTC+05:30) of each bar."""
    return candles.withColumn("trade_date", local_date("candle_ts"))


def bar_order() -> Column:
    """Order of copies of a bar: by request window, then by bar time."""
    return order_key(F.unix_date("request_from"), F.unix_micros("candle_ts"))


def stitch_daily(candles: DataFrame) -> DataFrame:
    """One daily bar per (instrument_token, trade_date).

    A bar dated on a request-window boundary comes back from both windows;
    the copy from the later ``request_from`` wins.  Written as an
    aggregation (``max_by``) so copies combine map-side.
    """
    daily = with_trade_date(candles.filter(F.col("interval") == "day"))
    return latest_by(daily, ["instrument_token", "trade_date"], bar_order(), BAR_COLUMNS).select(
        "instrument_token", "trade_date", *BAR_COLUMNS)


def resolve_tokens(master: DataFrame, symbols: list[str] = DEFAULT_INDICES, preferred_exchange: str = "NSE") -> DataFrame:
    """Instrument token per requested symbol: the preferred exchange first, then the smallest token.

    Replaces "first match in file order", which is not stable.
    """
    wanted = master.filter(F.col("tradingsymbol").isin(symbols))
    order = F.struct((F.col("exchange") != preferred_exchange).alias("_not_pref"), F.col("instrument_token"))
    return wanted.groupBy("tradingsymbol").agg(
        F.min_by(F.struct("instrument_token", "exchange"), order).alias("_pick"),
        F.count_distinct("instrument_token").alias("matches"),
    ).select("tradingsymbol", F.col("_pick.instrument_token").alias("instrument_token"),
             F.col("_pick.exchange").alias("exchange"), "matches")


def plan_chunks(master: DataFrame, start: dt.date = dt.date(2001, 1, 1), end: dt.date = dt.date(2026, 1, 1),
                years: int = 5, exchanges=("NSE", "BSE")) -> DataFrame:
    """Half-open request windows ``[chunk_from, chunk_to)`` of ``years`` years per cash-market instrument."""
    tokens = master.filter(F.col("exchange").isin(list(exchanges))).select("instrument_token").distinct()
    starts = F.sequence(F.lit(start), F.lit(end), F.expr(f"INTERVAL {years} YEARS"))
    chunks = tokens.select("instrument_token", F.explode(starts).alias("chunk_from")).filter(F.col("chunk_from") < F.lit(end))
    return chunks.select("instrument_token", "chunk_from",
                         F.least(F.add_months("chunk_from", 12 * years), F.lit(end)).alias("chunk_to"))
