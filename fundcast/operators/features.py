"""Model features of a wide (region, month) panel: calendar, regressors and target windows.

All features are window expressions over ``partitionBy(keys).orderBy(ts)``;
the shifted (causal) target features are a second window over the first, on
the same partitioning and order, so the whole feature table costs one
exchange and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.returns import simple_return

REGRESSOR_COLUMNS = ["food", "brent", "fx", "rate"]
SIZES = (3, 6, 12)


def series_features(v: str, keys: list[str], ts: str) -> dict[str, Column]:
    """pct change, expanding mean, three lags, three rolling means and three rolling deviations of ``v``."""
    w = Window.partitionBy(*keys).orderBy(ts)
    out = {
        f"{v}_pct": simple_return(F.col(v), F.lag(v, 1).over(w)),
        f"{v}_expmean": F.avg(v).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    }
    for k in (1, 2, 3):
        out[f"{v}_lag{k}"] = F.lag(v, k).over(w)
    for n in SIZES:
        frame = w.rowsBetween(1 - n, Window.currentRow)
        out[f"{v}_roll{n}"] = F.when(F.count(v).over(frame) == n, F.avg(v).over(frame))
    for n in SIZES:
        frame = w.rowsBetween(1 - n, Window.currentRow)
        out[f"{v}_std{n}"] = F.when(F.count(v).over(frame) == n, F.stddev_samp(v).over(frame))
    return out


def target_names(v: str = "y") -> list[str]:
    return [f"{v}_diff", f"{v}_pct", f"{v}_expmean", f"{v}_lag1", f"{v}_lag2", f"{v}_lag3",
            *[f"{v}_roll{n}" for n in SIZES], *[f"{v}_std{n}" for n in SIZES]]


def regressor_feature_names(v: str = "food") -> list[str]:
    return [f"{v}_pct", f"{v}_expmean", f"{v}_lag1", f"{v}_lag2", f"{v}_lag3",
            *[f"{v}_roll{n}" for n in SIZES], *[f"{v}_std{n}" for n in SIZES]]


FEATURE_ORDER = ["month", "quarter", "year", *REGRESSOR_COLUMNS, *target_names("y"), *regressor_feature_names("food")]
SHIFTED_IN_CAUSAL = ["y_diff", "y_pct", "y_expmean", *[f"y_roll{n}" for n in SIZES], *[f"y_std{n}" for n in SIZES]]


def forecast_features(wide: DataFrame, keys: list[str] = ("region_id",), ts: str = "period_date", mode: str = "causal",
                      drop_incomplete: bool = True) -> DataFrame:
    """The 30 model features per row, with ``y`` as the label.

    ``mode='causal'`` moves the target's difference, percent change,
    expanding mean and rolling statistics back one row, so no feature sees
    the current target; ``mode='contemporaneous'`` keeps them on the row.
    """
    keys = list(keys)
    if mode not in ("causal", "contemporaneous"):
        raise ValueError("mode must be 'causal' or 'contemporaneous'")
    w = Window.partitionBy(*keys).orderBy(ts)
    base = {"month": F.month(ts), "quarter": F.quarter(ts), "year": F.year(ts), "y_diff": F.col("y") - F.lag("y", 1).over(w)}
    base.update(series_features("y", keys, ts))
    base.update(series_features("food", keys, ts))
    staged = wide.select(*keys, ts, "y", *REGRESSOR_COLUMNS, *[c.alias(n) for n, c in base.items()])
    if mode == "causal":
        staged = staged.withColumns({c: F.lag(c, 1).over(w) for c in SHIFTED_IN_CAUSAL})
    out = staged.select(*keys, ts, "y", *[F.col(c).cast("int") if c in ("month", "quarter", "year") else F.col(c)
                                          for c in FEATURE_ORDER])
    if drop_incomplete:
        cond = F.lit(True)
        for c in FEATURE_ORDER:
            cond = cond & F.col(c).isNotNull()
        out = out.filter(cond)
    return out


def fraction_split(df: DataFrame, keys: list[str], ts: str, frac: float = 0.9, out: str = "split") -> DataFrame:
    """First ``round(frac * n)`` rows of each key (halves to even) are 'train', the rest 'test'."""
    w = Window.partitionBy(*keys).orderBy(ts)
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    cut = F.bround(F.lit(frac) * n, 0)
    return df.withColumn(out, F.when(F.row_number().over(w) <= cut, F.lit("train")).otherwise(F.lit("test")))


def feature_array(cols: list[str] = FEATURE_ORDER) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])
