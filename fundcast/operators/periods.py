"""Calendar operators for monthly panels: regular calendar, gap filling, future months."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.dates import is_month_start


def regularize_monthly(panel: DataFrame, keys: list[str], ts: str = "period_date", value: str = "value") -> DataFrame:
    """Every month start from each series' first to last month-start row; missing months are NULL.

    Rows dated inside a month are dropped, not moved.  Each row brings the
    missing months up to the next row of its series, so the calendar needs no
    join and keeps the panel's partitioning.
    """
    following = F.add_months(F.lead(ts).over(Window.partitionBy(*keys).orderBy(ts)), -1)
    rows = panel.filter(is_month_start(ts)).select(*keys, F.col(ts).alias("_at"), value, F.greatest(ts, following).alias("_last"))
    months = rows.select("*", F.explode(F.sequence("_at", "_last", F.expr("INTERVAL 1 MONTH"))).alias(ts))
    return months.select(*keys, ts, F.when(F.col(ts) == F.col("_at"), F.col(value)).alias(value))


def interpolate_time(df: DataFrame, keys: list[str], ts: str = "period_date", value: str = "value") -> DataFrame:
    """Linear interpolation in elapsed days between the nearest non-NULL neighbours.

    Leading NULLs stay NULL; trailing NULLs take the last non-NULL value.
    Adds ``imputed``, true exactly where a NULL was replaced.  The next
    neighbour is looked up backwards in time: a frame that only grows is worked
    out once a row, while one up to the series' end starts again at every row.
    """
    so_far = [Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
              for order in (F.desc(ts), F.asc(ts))]
    obs = F.when(F.col(value).isNotNull(), F.struct(F.col(ts).alias("t"), F.col(value).alias("v")))
    nxt, prev = (F.last(obs, ignorenulls=True).over(w) for w in so_far)
    with_nb = df.withColumn("_n", nxt).withColumn("_p", prev)
    span = F.datediff(F.col("_n.t"), F.col("_p.t"))
    linear = F.col("_p.v") + (F.col("_n.v") - F.col("_p.v")) * F.datediff(F.col(ts), F.col("_p.t")) / span
    filled = (F.when(F.col(value).isNotNull(), F.col(value))
              .when(F.col("_p").isNotNull() & F.col("_n").isNotNull(), linear)
              .when(F.col("_p").isNotNull(), F.col("_p.v")))
    return with_nb.withColumns({
        value: filled,
        "imputed": F.col(value).isNull() & filled.isNotNull(),
    }).drop("_p", "_n")


def last_month_start_before(panel: DataFrame, keys: list[str], cutoff, ts: str = "period_date") -> DataFrame:
    """Per series: the latest month-start date on or before ``cutoff``."""
    return panel.filter(is_month_start(ts) & (F.col(ts) <= F.lit(cutoff))).groupBy(*keys).agg(F.max(ts).alias("_last"))


def future_months(last: DataFrame, keys: list[str], horizon: int = 60, ts: str = "period_date") -> DataFrame:
    """``horizon`` month starts after each key's ``_last`` month, numbered by ``step``."""
    steps = F.sequence(F.lit(1), F.lit(horizon))
    return last.select(*keys, "_last", F.explode(steps).alias("step")).select(
        *keys, F.col("step").cast("int").alias("step"), F.add_months("_last", F.col("step")).alias(ts))
