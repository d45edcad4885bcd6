"""Grouped measures: annualised return and volatility, forecast errors, profiles.

All are single ``groupBy().agg()`` calls, so Spark computes partial
aggregates map-side and shuffles only one small buffer per group and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundcast.functions.returns import TRADING_DAYS, annualised_return, annualised_volatility


def annual_measures(log_ret: str, simple_ret: str, periods: int = TRADING_DAYS, count_col: str | None = None) -> list[Column]:
    """Return, volatility and count aggregates for one calendar bucket.

    ``annual_return = exp(periods * mean(log_ret)) - 1`` and
    ``annual_volatility = stddev_samp(simple_ret) * sqrt(periods)``, NULL
    with fewer than two returns.  Partial years also scale by ``periods``.
    """
    n = F.count(count_col or simple_ret)
    return [
        n.alias("n_returns"),
        annualised_return(F.avg(log_ret), periods).alias("annual_return"),
        F.when(F.count(simple_ret) >= 2, annualised_volatility(F.stddev_samp(simple_ret), periods)).alias("annual_volatility"),
    ]


def error_measures(actual: str, pred: str) -> list[Column]:
    e = F.col(actual) - F.col(pred)
    return [
        F.count(e).alias("n"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
    ]


def safe_corr(x: str, y: str) -> Column:
    """Pearson correlation; NULL (not an error) when either side is constant."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Type, row count, NULL count and distinct count of each top-level column.

    One small aggregation per column, each reading only that column from
    the scan; distinct counts are exact.  Separate per-column aggregates
    avoid the row expansion Spark uses for several exact distincts at once,
    which would copy wide columns (JSON bodies) once per profiled column.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    parts = []
    for c in df.columns:
        value = F.when(F.octet_length(c) > 64, F.sha2(c, 256)).otherwise(F.col(c)) if types[c] == "string" else F.col(c)
        parts.append(df.select(c).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col(c).isNull()).alias("nulls"),
            F.count_distinct(value).alias("distinct_values"),
        ).select(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.lit(types[c]).alias("data_type"), "rows", "nulls", "distinct_values"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
