"""One row per key: any row, or the latest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_row_per_key(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Collapse duplicate keys to one deterministic row (the least struct of ``cols``).

    Used for "any one row when several" lookups; it is an aggregation, so it
    combines map-side before the shuffle.
    """
    picked = F.min(F.struct(*[F.col(c) for c in cols])).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def order_key(high: Column, low: Column) -> Column:
    """Two whole numbers as one that sorts by ``high``, then ``low``; NULL when either is."""
    return high.cast("decimal(20,0)") * F.lit(str(1 << 64)).cast("decimal(20,0)") + low


def latest_by(df: DataFrame, keys: list[str], order: Column | str, cols: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order``.

    Partial aggregation collapses repeated keys before the shuffle, so a hot
    key never lands whole in one task.  Each column is picked on its own, which
    for fixed-width columns is a hash aggregation, without sorting; all picks
    see the rows in one order and so agree on the row.
    """
    return df.groupBy(*keys).agg(*[F.max_by(c, order).alias(c) for c in cols])
