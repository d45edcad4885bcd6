"""Seasonal decomposition of monthly panels.

* STL runs in a pandas UDF: the algorithm iterates LOESS fits within a series,
  which no built-in expression can do.  Each series is one row with its values
  in an array, bounded by its calendar length, and those of a batch that are
  equally long are decomposed together.
* The classical moving-average decomposition is plain window and aggregate
  expressions and stays in the JVM.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.kernels.stl import stl
from fundcast.operators.windows import whole_series

MIN_PERIODS = 2
COMPONENTS = ["trend", "seasonal", "remainder"]


def stl_decompose(df: DataFrame, keys: list[str], ts: str = "period_date", value: str = "value", period: int = 12,
                  seasonal: int = 7, trend: int = 23, low_pass: int = 13, inner: int = 2, outer: int = 15,
                  passthrough: list[str] | None = None, keep_missing: bool = False) -> DataFrame:
    """Robust STL of each series (rows with a non-NULL ``value``; with ``keep_missing`` the others follow without components).

    Series with fewer than two full periods get NULL components and status
    'too_short'.  ``value`` equals trend + seasonal + remainder.
    """
    names = [ts, "value", *(passthrough or [])]
    series = whole_series(df, keys, ts, value, *names[2:])

    @F.pandas_udf("trend array<double>, seasonal array<double>, remainder array<double>")
    def components(values: pd.Series) -> pd.DataFrame:
        found = np.full((len(values), 3), None)
        usable = values.map(lambda y: len(y) if len(y) >= MIN_PERIODS * period and np.isfinite(y).all() else 0).to_numpy()
        for n in np.unique(usable[usable > 0]):
            at = np.flatnonzero(usable == n)
            y = np.stack(values.iloc[at].to_list(), axis=1)
            parts = stl(y, period, seasonal, trend, low_pass, inner, outer)
            for part in parts[1:]:  # of a constant or straight series, only rounding is left
                part[:, np.abs(part).max(axis=0) <= 1e-10 * np.abs(y).max(axis=0)] = 0.0
            for i, part in enumerate(parts):
                for row, column in zip(at, part.T):
                    found[row, i] = column
        return pd.DataFrame(found, columns=COMPONENTS)

    split = series.withColumn("_parts", components("_rows.value"))
    if keep_missing:
        split = split.withColumn("_rows", F.concat("_rows", "_missing"))
    return split.select(*keys, F.when(F.col("_parts.trend").isNull(), "too_short").otherwise("ok").alias("status"), F.inline(F.arrays_zip(
        *[F.col("_rows")[c] for c in names], *[F.coalesce(F.col("_parts")[c], F.array().cast("array<double>")) for c in COMPONENTS]
    )).alias(*names, *COMPONENTS)).select(*keys, *names, *COMPONENTS, "status")


def stl_impute(filled: DataFrame, keys: list[str], ts: str = "period_date", **stl_args) -> DataFrame:
    """Replace interpolated months by trend + seasonal of the STL of the filled series.

    ``filled`` is the output of ``interpolate_time`` (``value``, ``imputed``).
    Observed values are unchanged, leading NULLs stay NULL, and series too
    short to decompose keep the linear fill.
    """
    comps = stl_decompose(filled, keys, ts, "value", passthrough=["imputed"], keep_missing=True, **stl_args)
    repl = F.when(F.col("imputed") & (F.col("status") == "ok"), F.col("trend") + F.col("seasonal")).otherwise(F.col("value"))
    return comps.select(*keys, ts, repl.alias("value"), "imputed")


def classical_decompose(df: DataFrame, keys: list[str], ts: str = "period_date", value: str = "value",
                        period: int = 12) -> DataFrame:
    """Additive decomposition: centred 2x12 moving average, phase means centred to zero.

    Series with fewer than two periods get NULL components.
    """
    half = period // 2
    w = Window.partitionBy(*keys).orderBy(ts)
    series = df.filter(F.col(value).isNotNull()).select(*keys, ts, F.col(value).alias("_x"))
    inner = F.sum("_x").over(w.rowsBetween(-(half - 1), half - 1))
    ends = F.lag("_x", half).over(w) + F.lead("_x", half).over(w)
    staged = series.withColumns({
        "_trend": (inner + ends / 2.0) / float(period),
        "_phase": ((F.row_number().over(w) - 1) % period).cast("int"),
        "_n": F.count(F.lit(1)).over(Window.partitionBy(*keys)),
    }).withColumn("_trend", F.when(F.col("_n") >= MIN_PERIODS * period, F.col("_trend")))
    phase_means = staged.filter(F.col("_trend").isNotNull()).groupBy(*keys, "_phase").agg(
        F.avg(F.col("_x") - F.col("_trend")).alias("_s"))
    centred = phase_means.withColumn("_s", F.col("_s") - F.avg("_s").over(Window.partitionBy(*keys)))
    joined = staged.join(centred, [*keys, "_phase"], "left")
    seasonal = F.when(F.col("_n") >= MIN_PERIODS * period, F.col("_s"))
    return joined.select(*keys, ts, F.col("_trend").alias("trend"), seasonal.alias("seasonal"),
                         (F.col("_x") - F.col("_trend") - seasonal).alias("resid"))


def seasonal_strength(components: DataFrame, keys: list[str], threshold: float = 0.3) -> DataFrame:
    """``max(0, 1 - Var(R) / Var(S + R))`` per series, and whether it is at most ``threshold``."""
    ok = components.filter(F.col("status") == "ok")
    agg = ok.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.var_samp("remainder").alias("_vr"),
        F.var_samp(F.col("seasonal") + F.col("remainder")).alias("_vsr"))
    strength = F.when(F.col("_vsr") != 0, F.greatest(F.lit(0.0), F.lit(1.0) - F.col("_vr") / F.col("_vsr")))
    return agg.select(*keys, "n", strength.alias("strength")).withColumn(
        "low_seasonality", F.when(F.col("strength").isNotNull(), F.col("strength") <= threshold))
