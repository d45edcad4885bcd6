"""Daily closes from landed price responses: the latest response that holds a day decides its close."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.runtime import run_dir, table_path, write_table
from fundcast.sources.tables import table_location

CANDLES = "data struct<candles: array<array<string>>>"
COLUMNS = "date array<string>, closing_value array<string>"


def closes_of_candles(fetches: DataFrame) -> DataFrame:
    """Closes per instrument and day from bodies ``{"data": {"candles": [[time, open, high, low, close, volume], ...]}}``.

    The day is the date as written in the time, whatever the session's time zone.
    """
    usable = fetches.filter((F.col("http_status") == 200) & (F.col("interval") == "day"))
    bars = F.from_json("body", CANDLES)["data"]["candles"]
    items = F.transform(bars, lambda c: F.struct(F.get(c, F.lit(0)).alias("day"), F.get(c, F.lit(4)).alias("close")))
    return _latest_closes(usable, items, "instrument_token")


def closes_of_columns(fetches: DataFrame) -> DataFrame:
    """Closes per ticker and day from bodies of parallel arrays ``date`` and ``closing_value``; unequal ones are refused."""
    parsed = fetches.filter(F.col("http_status") == 200).withColumn("p", F.from_json("body", COLUMNS))
    days, closes = F.col("p.date"), F.col("p.closing_value")
    items = F.when(F.size(days) == F.size(closes), F.arrays_zip(days.alias("day"), closes.alias("close")))
    return _latest_closes(parsed, items, "ticker")


def _latest_closes(fetches: DataFrame, items: Column, key: str) -> DataFrame:
    """One row per ``key`` and day: of the latest fetch with that day, its last item, even if that has no close."""
    each = fetches.select(key, "fetched_at", "fetch_id", F.posexplode(items).alias("place", "item"))
    number = F.col("item.close").try_cast("double")
    typed = each.select(key, F.try_to_date(F.substring("item.day", 1, 10), "yyyy-MM-dd").alias("trade_date"),
                        F.when(~F.isnan(number), number).alias("close"), "fetched_at", "fetch_id", "place")
    latest = F.max_by(F.struct("close", "fetch_id"), F.struct("fetched_at", "fetch_id", "place")).alias("latest")
    return typed.filter(F.col("trade_date").isNotNull()).groupBy(key, "trade_date").agg(latest).select(key, "trade_date", "latest.*")


def candles_to_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily closes of ``candle_fetches``."""
    closes = closes_of_candles(spark.read.parquet(table_location(data_dir, "candle_fetches")))
    return write_table(closes, table_path(run_dir(spark, "candles_to_closes"), "daily_closes"))


def columnar_to_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily closes of ``series_fetches``."""
    closes = closes_of_columns(spark.read.parquet(table_location(data_dir, "series_fetches")))
    return write_table(closes, table_path(run_dir(spark, "columnar_to_closes"), "daily_closes"))
