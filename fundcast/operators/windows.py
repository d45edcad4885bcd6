"""Row-based trailing window features over a panel ``(keys, ts, values)``.

Every window is ``partitionBy(keys).orderBy(ts)``; windows count rows, not
days.  Functions that share a partition and order spec are evaluated by one
exchange, one sort and one Window operator, so several features cost one
shuffle.  A panel's group is one series (bounded by its calendar length), so
no task ever holds more than one series' rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: list[str], ts: str):
    return Window.partitionBy(*keys).orderBy(ts)


def lag_columns(value: str, keys: list[str], ts: str, lags=(1, 2, 3), prefix: str | None = None) -> dict[str, Column]:
    w = series_window(keys, ts)
    p = prefix or f"{value}_lag"
    return {f"{p}{k}": F.lag(value, k).over(w) for k in lags}


def expanding_mean_col(value: str, keys: list[str], ts: str) -> Column:
    w = series_window(keys, ts).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.avg(value).over(w)


def rolling_mean_col(value: str, keys: list[str], ts: str, size: int) -> Column:
    """Mean of the ``size`` rows ending here; NULL unless all of them exist and are non-NULL."""
    w = series_window(keys, ts).rowsBetween(1 - size, Window.currentRow)
    return F.when(F.count(value).over(w) == size, F.avg(value).over(w))


def rolling_std_col(value: str, keys: list[str], ts: str, size: int) -> Column:
    """Sample standard deviation with the rolling-mean frame and guard."""
    w = series_window(keys, ts).rowsBetween(1 - size, Window.currentRow)
    return F.when(F.count(value).over(w) == size, F.stddev_samp(value).over(w))


def serial_number(df: DataFrame, keys: list[str], ts: str, out: str = "sno") -> DataFrame:
    """0-based position of each row within its series, in ``ts`` order."""
    return df.withColumn(out, (F.row_number().over(series_window(keys, ts)) - 1).cast("bigint"))


def head_tail(df: DataFrame, keys: list[str], ts: str, n: int = 5) -> DataFrame:
    """First and last ``n`` rows per series, with their 0-based position.

    ``position`` is 'head' for the first ``n`` rows and 'tail' for the rest
    of the kept rows.  Uses one ascending row number and a per-series count.
    """
    w = series_window(keys, ts)
    total = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    numbered = df.withColumns({"sno": (F.row_number().over(w) - 1).cast("bigint"), "_n": total})
    kept = numbered.filter((F.col("sno") < n) | (F.col("sno") >= F.col("_n") - n))
    return kept.withColumn("position", F.when(F.col("sno") < n, F.lit("head")).otherwise(F.lit("tail"))).drop("_n")


def spread_by_key(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Range-partition rows by series key ahead of a per-series pandas kernel.

    A panel is small in bytes but costly in CPU per series.  Adaptive query
    execution sizes shuffle partitions by bytes, so it would merge the whole
    panel into one task and run every series' kernel one after another.  An
    explicit partition count (the session's shuffle partitions by default) is
    kept as asked, so the series stay spread over all cores.  Range
    partitioning on the keys also satisfies the grouped operator that
    follows (no second shuffle), and unlike a hash partitioning identical to
    an upstream one it is not dropped as redundant.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[F.col(k) for k in keys])


def whole_series(df: DataFrame, keys: list[str], ts: str, value: str, *more: str) -> DataFrame:
    """One row per series: its ``keys``, the array ``_rows`` of its rows with a value, in ``ts`` order, and ``_missing``, the others.

    They are small in bytes but costly in CPU, and adaptive query execution
    would leave them in a few tasks.  So they are dealt out over all of the
    session's shuffle partitions.
    """
    rows = df.select(*keys, F.struct(F.col(ts).cast("date").alias(ts), F.col(value).cast("double").alias("value"), *more).alias("_row"))
    known = F.col("_row.value").isNotNull()
    series = rows.groupBy(*keys).agg(F.array_sort(F.collect_list(F.when(known, F.col("_row")))).alias("_rows"),
                                     F.collect_list(F.when(~known, F.col("_row"))).alias("_missing"))
    return series.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
