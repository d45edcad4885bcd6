"""Declared schemas of the raw inputs and a reader that applies them.

Reading with a declared schema (instead of inferring one per run) keeps types
stable across loads and lets the Parquet reader prune columns: a job that
needs two columns of ``nav_fetches`` never reads the JSON bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_TICKERS = ["gold_fut", "silver_fut", "crude_fut"]


def _ticker_struct(kind: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(t, kind) for t in _TICKERS])


SCHEMAS: dict[str, T.StructType] = {
    "scheme_catalog": T.StructType([
        T.StructField("scheme_code", T.LongType(), False),
        T.StructField("scheme_name", T.StringType()),
        T.StructField("isin_growth", T.StringType()),
        T.StructField("isin_div_reinvestment", T.StringType()),
    ]),
    "broker_funds": T.StructType([
        T.StructField("tradingsymbol", T.StringType(), False),
        T.StructField("amc", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("dividend_type", T.StringType()),
        T.StructField("scheme_type", T.StringType()),
        T.StructField("plan", T.StringType()),
        T.StructField("last_price_date", T.DateType()),
    ]),
    "nav_fetches": T.StructType([
        T.StructField("fetch_id", T.LongType(), False),
        T.StructField("scheme_code", T.LongType(), False),
        T.StructField("request_url", T.StringType(), False),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampType(), False),
        T.StructField("body", T.StringType()),
    ]),
    "instrument_master": T.StructType([
        T.StructField("tradingsymbol", T.StringType(), False),
        T.StructField("instrument_token", T.LongType(), False),
        T.StructField("exchange", T.StringType(), False),
        T.StructField("segment", T.StringType()),
        T.StructField("name", T.StringType()),
    ]),
    "price_candles": T.StructType([
        T.StructField("instrument_token", T.LongType(), False),
        T.StructField("interval", T.StringType(), False),
        T.StructField("request_from", T.DateType(), False),
        T.StructField("request_to", T.DateType(), False),
        T.StructField("candle_ts", T.TimestampType(), False),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]),
    "commodity_prices": T.StructType([
        T.StructField("trade_date", T.DateType(), False),
        T.StructField("open", _ticker_struct(T.DoubleType())),
        T.StructField("high", _ticker_struct(T.DoubleType())),
        T.StructField("low", _ticker_struct(T.DoubleType())),
        T.StructField("close", _ticker_struct(T.DoubleType())),
        T.StructField("volume", _ticker_struct(T.LongType())),
    ]),
    "macro_observations": T.StructType([
        T.StructField("region_id", T.LongType(), False),
        T.StructField("series_key", T.StringType(), False),
        T.StructField("period", T.StringType(), False),
        T.StructField("value", T.DoubleType()),
        T.StructField("unit", T.StringType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]),
}

INPUT_TABLES = list(SCHEMAS)


def table_location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """One input table as a stream, whether it is one file or a folder of them.

    The location is a pattern because a plain path of a stream must be a folder.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_location(data_dir, name).removesuffix(".parquet") + "{.parquet}")
