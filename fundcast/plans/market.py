"""Market jobs: stitched daily closes, index and commodity returns, annual metrics.

One window by instrument (or ticker) serves all series at once; each series
holds at most one row per trading day after stitching, so a window group is
bounded by the calendar.  The token lookup is a tiny aggregate over the
instrument dump and joins to the bars by token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.functions.returns import log_return, simple_return
from fundcast.operators.aggregates import annual_measures
from fundcast.operators.windows import head_tail, series_window
from fundcast.runtime import replace_partitions, run_dir, table_path, write_table
from fundcast.sources import candles as C
from fundcast.sources.commodities import unpivot_tickers
from fundcast.sources.tables import read_table


def close_returns(df: DataFrame, keys: list[str], ts: str, close: str = "close") -> DataFrame:
    """pct_change against the previous row's close, and its log; rows without a return drop out.

    NULL closes are not filled forward: they break the return on both sides.
    """
    w = series_window(keys, ts)
    pct = simple_return(F.col(close), F.lag(close, 1).over(w))
    return df.withColumn("pct_change", pct).filter(F.col("pct_change").isNotNull()).withColumn(
        "log_return", log_return(F.col("pct_change")))


def index_returns(closes: DataFrame, tokens: DataFrame) -> DataFrame:
    tagged = closes.join(tokens.select(F.col("tradingsymbol").alias("trading_symbol"), "instrument_token"), "instrument_token")
    rets = close_returns(tagged.select("trading_symbol", "instrument_token", "trade_date", "close"),
                         ["instrument_token"], "trade_date")
    return rets.select("trading_symbol", "instrument_token", "trade_date", "close", "pct_change", "log_return")


def annual_index_metrics(rets: DataFrame) -> DataFrame:
    measures = annual_measures("log_return", "pct_change", count_col="pct_change")
    return rets.groupBy("instrument_token", F.year("trade_date").alias("year")).agg(
        F.min("trading_symbol").alias("trading_symbol"), *measures).select(
        "instrument_token", F.col("year").cast("int").alias("year"), "trading_symbol", "n_returns",
        "annual_return", "annual_volatility")


# --------------------------------------------------------------------------- jobs

def resolve_instrument_tokens(spark: SparkSession, data_dir: str, symbols: list[str] | None = None) -> DataFrame:
    return C.resolve_tokens(read_table(spark, data_dir, "instrument_master"), symbols or C.DEFAULT_INDICES)


def plan_candle_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.plan_chunks(read_table(spark, data_dir, "instrument_master"))


def stitched_closes_lazy(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.stitch_daily(read_table(spark, data_dir, "price_candles"))


def stitch_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(stitched_closes_lazy(spark, data_dir), table_path(run_dir(spark, "daily_closes"), "daily_closes"))


def index_returns_lazy(spark: SparkSession, data_dir: str, symbols: list[str] | None = None) -> DataFrame:
    tokens = C.resolve_tokens(read_table(spark, data_dir, "instrument_master"), symbols or C.DEFAULT_INDICES)
    candles = read_table(spark, data_dir, "price_candles")
    # Keep only the bars of the resolved tokens before stitching (semi join on a three-row table).
    wanted = candles.join(tokens.select("instrument_token"), "instrument_token", "left_semi")
    return index_returns(C.stitch_daily(wanted), tokens)


def index_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(index_returns_lazy(spark, data_dir), table_path(run_dir(spark, "index_returns"), "index_returns"))


def export_index_returns(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Daily index returns as headed CSV files below ``folder``, by year; only the years that the input covers are replaced."""
    dated = index_returns_lazy(spark, data_dir).withColumn("year", F.date_format("trade_date", "yyyy").cast("int"))
    # One file a year: an index has some 250 trading days in it.
    return replace_partitions(dated.repartition("year"), folder or f"{run_dir(spark, 'index_returns')}/csv", "year", "csv")


def market_annual_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return annual_index_metrics(index_returns_lazy(spark, data_dir))


def unpivot_commodity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_tickers(read_table(spark, data_dir, "commodity_prices"))


def commodity_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    long = unpivot_tickers(read_table(spark, data_dir, "commodity_prices")).select("ticker", "trade_date", "close")
    rets = close_returns(long, ["ticker"], "trade_date").select("ticker", "trade_date", "close", "pct_change", "log_return")
    return write_table(rets, table_path(run_dir(spark, "commodity_returns"), "commodity_returns"))


def first_last_rows_per_series(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    closes = stitched_closes_lazy(spark, data_dir).select("instrument_token", "trade_date", "close")
    return head_tail(closes, ["instrument_token"], "trade_date", n).select(
        "instrument_token", "trade_date", "sno", "close", "position")
