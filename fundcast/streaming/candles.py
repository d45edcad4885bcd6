"""Price bars kept current as they land: daily-close upserts and streaming minute-to-day roll-up.

* ``CloseStore`` upserts batches of daily bars into the stored closes keyed by
  (instrument_token, trade_date): the bar from the later request window wins
  and equal ones change nothing, so any batching, order or rerun ends in the
  table that stitching all bars at once gives.  Each request window is recorded
  with a digest of its bars: it is merged again only if other bars landed in it.
* ``minute_to_daily_stream`` rolls intraday bars up to one daily bar per
  instrument and exchange-local day.  A bar may be delivered more than once
  (overlapping request windows, replays); the day's bars are kept in
  per-(instrument, day) state keyed by bar time, so a copy counts once and a
  late bar updates a day already reported.  State per group is bounded by the
  minutes in a day; an optional watermark drops the state of days older than
  the allowed lateness.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fundcast.functions.dates import EXCHANGE_UTC_OFFSET_SECONDS, local_date
from fundcast.operators.relational import latest_by
from fundcast.runtime import run_dir
from fundcast.sources.candles import BAR_COLUMNS, bar_order, with_trade_date
from fundcast.sources.tables import read_table, stream_table
from fundcast.streaming.changelog import ChangelogSink
from fundcast.streaming.upserts import UpsertTable

CLOSE_SCHEMA = T.StructType([
    T.StructField("instrument_token", T.LongType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("request_from", T.DateType()),
    T.StructField("candle_ts", T.TimestampType()),
])
WINDOW_RECORD = T.StructType([
    T.StructField("instrument_token", T.LongType()),
    T.StructField("request_from", T.DateType()),
    T.StructField("bars", T.LongType()),
    T.StructField("digest", T.DecimalType(38, 0)),
])
CLOSE_COLUMNS = ["instrument_token", "trade_date", *BAR_COLUMNS]


def _latest_bar(df: DataFrame) -> DataFrame:
    keep = [c for c in CLOSE_SCHEMA.fieldNames() if c not in ("instrument_token", "trade_date")]
    return latest_by(df, ["instrument_token", "trade_date"], bar_order(), keep)


class CloseStore:
    """Stored daily closes, merged batch by batch.

    The stored rows keep the winning bar's ``request_from`` and ``candle_ts``
    so a later batch can be compared with them; ``read`` returns the closes.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = UpsertTable(spark, root, CLOSE_SCHEMA, WINDOW_RECORD, _latest_bar)

    def merge(self, candles: DataFrame) -> bool:
        """Upsert the daily bars of every request window that holds other bars than when it was last merged; False if none does."""
        daily = candles.filter(F.col("interval") == "day")
        digest = F.sum(F.xxhash64("candle_ts", *BAR_COLUMNS).cast("decimal(20,0)"))
        windows = daily.groupBy("instrument_token", "request_from").agg(
            F.count("*").alias("bars"), digest.cast("decimal(38,0)").alias("digest"))
        return self.table.merge(windows, lambda new: with_trade_date(daily.join(
            new.select("instrument_token", "request_from"), ["instrument_token", "request_from"], "left_semi")))

    def read(self) -> DataFrame:
        return self.table.read().select(*CLOSE_COLUMNS)


# --------------------------------------------------------------------------- streaming

_DAY_STATE = T.StructType([
    T.StructField("ts", T.ArrayType(T.LongType())),
    T.StructField("rf", T.ArrayType(T.IntegerType())),
    T.StructField("o", T.ArrayType(T.DoubleType())),
    T.StructField("h", T.ArrayType(T.DoubleType())),
    T.StructField("l", T.ArrayType(T.DoubleType())),
    T.StructField("c", T.ArrayType(T.DoubleType())),
    T.StructField("v", T.ArrayType(T.LongType())),
])
_DAY_OUT = T.StructType([
    T.StructField("instrument_token", T.LongType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("bars", T.LongType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("first_us", T.LongType()),
    T.StructField("last_us", T.LongType()),
])
_STATE_COLS = ["ts", "rf", "o", "h", "l", "c", "v"]
_MICROS_PER_DAY = 86_400 * 1_000_000


def _nullable(x) -> float | None:
    return None if x is None or (isinstance(x, float) and np.isnan(x)) else float(x)


def _typed(cols) -> pd.DataFrame:
    """Bars as typed columns: integer times, float prices and volume (NaN for NULL)."""
    out = {c: pd.to_numeric(pd.Series(cols[c], dtype="object"), errors="coerce").astype("float64")
           for c in ("o", "h", "l", "c", "v")}
    out["ts"] = pd.to_numeric(pd.Series(cols["ts"], dtype="object")).astype("int64")
    out["rf"] = pd.to_numeric(pd.Series(cols["rf"], dtype="object")).astype("int64")
    return pd.DataFrame(out)[_STATE_COLS]


def _roll_day(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState,
              expire: bool = False) -> Iterator[pd.DataFrame]:
    """Fold a day's new bars into its stored bars and emit the day's summary.

    With ``expire`` the state times out once the watermark passes the end of
    the day.
    """
    token, day = int(key[0]), int(key[1])
    if state.hasTimedOut:
        state.remove()
        return
    frames = [_typed(b) for b in batches]
    if state.exists:
        frames.insert(0, _typed(dict(zip(_STATE_COLS, state.get))))
    bars = pd.concat(frames, ignore_index=True)
    # One bar per bar time: the copy from the latest request window.
    bars = bars.sort_values(["ts", "rf"], kind="stable").drop_duplicates("ts", keep="last").reset_index(drop=True)
    state.update((
        [int(x) for x in bars["ts"]], [int(x) for x in bars["rf"]],
        *[[_nullable(x) for x in bars[c]] for c in ("o", "h", "l", "c")],
        [None if np.isnan(x) else int(x) for x in bars["v"]],
    ))
    if expire:
        end_of_day_ms = ((day + 1) * _MICROS_PER_DAY - EXCHANGE_UTC_OFFSET_SECONDS * 1_000_000) // 1000
        state.setTimeoutTimestamp(max(end_of_day_ms, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame([{
        "instrument_token": token, "day": day, "bars": len(bars),
        "open": _nullable(bars["o"].iloc[0]), "high": _nullable(bars["h"].max()), "low": _nullable(bars["l"].min()),
        "close": _nullable(bars["c"].iloc[-1]), "volume": int(bars["v"].fillna(0).sum()),
        "first_us": int(bars["ts"].iloc[0]), "last_us": int(bars["ts"].iloc[-1]),
    }])


def minute_to_daily_stream(candles: DataFrame, lateness: str | None = None) -> DataFrame:
    """Streaming roll-up of minute bars to daily bars per (instrument_token, trade_date).

    With ``lateness`` (for example ``"3 days"``) a day's state is dropped once
    the watermark passes the day's end; bars later than that are ignored.
    Without it every day stays open for late bars.
    """
    minute = candles.filter(F.col("interval") == "minute")
    if lateness:
        minute = minute.withWatermark("candle_ts", lateness)
    shaped = minute.select(
        "instrument_token", F.unix_date(local_date("candle_ts")).alias("day"), "candle_ts",
        F.unix_micros("candle_ts").alias("ts"), F.unix_date("request_from").alias("rf"),
        F.col("open").alias("o"), F.col("high").alias("h"), F.col("low").alias("l"),
        F.col("close").alias("c"), F.col("volume").alias("v"),
    )
    timeout = GroupStateTimeout.EventTimeTimeout if lateness else GroupStateTimeout.NoTimeout
    daily = shaped.groupBy("instrument_token", "day").applyInPandasWithState(
        functools.partial(_roll_day, expire=bool(lateness)), _DAY_OUT, _DAY_STATE, "update", timeout)
    return daily.select(
        "instrument_token", F.date_from_unix_date("day").alias("trade_date"), "bars", "open", "high", "low",
        "close", "volume", F.timestamp_micros("first_us").alias("first_ts"),
        F.timestamp_micros("last_us").alias("last_ts"))


def run_minute_bars_daily(candles: DataFrame, root: str, lateness: str | None = None) -> DataFrame:
    """Process what has landed in the stream ``candles`` so far, then return the daily bars.

    ``root`` holds the checkpoint and the changelog; rerunning with the same
    root resumes from the last committed micro-batch.
    """
    sink = ChangelogSink(candles.sparkSession, root, ["instrument_token", "trade_date"])
    sink.run(minute_to_daily_stream(candles, lateness), "update")
    return sink.read()


def stream_minute_bars_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars rolled up from the landed minute bars of ``price_candles`` read as a stream."""
    return run_minute_bars_daily(stream_table(spark, data_dir, "price_candles"), run_dir(spark, "minute_bars_daily"))


def candle_close_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The daily closes stored at ``root`` after merging the bars of ``price_candles`` that landed since the last merge."""
    store = CloseStore(spark, root or run_dir(spark, "close_store"))
    store.merge(read_table(spark, data_dir, "price_candles"))
    return store.read()
