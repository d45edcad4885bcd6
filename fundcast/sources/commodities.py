"""Field-by-ticker futures table reshaped to one row per trading day and ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_FIELDS = ["open", "high", "low", "close", "volume"]


def tickers_of(df: DataFrame, field: str = "close") -> list[str]:
    """Ticker names, read from the struct type of one price field (schema only, no data pass)."""
    dtype = df.schema[field].dataType
    assert isinstance(dtype, T.StructType)
    return [f.name for f in dtype.fields]


def unpivot_tickers(df: DataFrame, date_col: str = "trade_date") -> DataFrame:
    """One row per (date, ticker) where any field of that ticker is non-NULL.

    ``inline`` of an array of per-ticker structs: a map-only reshape inside
    whole-stage code generation.
    """
    rows = [
        F.struct(F.lit(t.lower()).alias("ticker"),
                 *[F.col(f"{field}.{t}").alias(field) for field in PRICE_FIELDS])
        for t in tickers_of(df)
    ]
    long = df.select(date_col, F.inline(F.array(*rows)))
    any_value = F.lit(False)
    for field in PRICE_FIELDS:
        any_value = any_value | F.col(field).isNotNull()
    return long.filter(any_value).select(
        date_col, "ticker", *[F.col(f).cast("double" if f != "volume" else "bigint").alias(f) for f in PRICE_FIELDS])
