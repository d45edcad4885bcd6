"""Statistical diagnostics of panels, one result row per series (or per series and lag).

* Ljung-Box and Pearson screening are aggregates and windows (JVM-side);
  only the final p-values go through a vectorised pandas UDF.
* ADF, KPSS and Canova-Hansen need per-series least squares with a lag
  search, and the ACF sums of products at every lag, so they run in a pandas
  UDF over rows of one whole series each.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundcast.functions.stats import chi2_upper_p, t_two_sided_p
from fundcast.kernels import unitroot as U
from fundcast.operators.windows import whole_series

Z95 = 1.96


def _tested(df: DataFrame, keys: list[str], ts: str, value: str, test: Callable[[np.ndarray], dict], fields: str) -> DataFrame:
    """One row per series: its ``keys`` and the ``fields`` that ``test`` finds in its values."""
    @F.pandas_udf(fields)
    def run(values: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in fields.split(", ")]
        return pd.DataFrame([test(x) for x in values], columns=names, dtype=object)

    series = whole_series(df, keys, ts, value).filter(F.size("_rows") > 0)
    return series.select(*keys, run("_rows.value").alias("_found")).select(*keys, "_found.*")


def adf_test(df: DataFrame, keys: list[str], ts: str = "period_date", value: str = "value") -> DataFrame:
    out = _tested(df, keys, ts, value, U.adf, "n_obs long, used_lag int, statistic double, p_value double")
    return out.withColumn("stationary", F.col("p_value") <= 0.05)


def kpss_test(df: DataFrame, keys: list[str], ts: str = "period_date", value: str = "value") -> DataFrame:
    out = _tested(df, keys, ts, value, U.kpss, "n long, lags int, statistic double, p_value double")
    return out.withColumn("stationary", F.col("p_value") > 0.05)


def canova_hansen_test(df: DataFrame, keys: list[str], ts: str = "period_date", value: str = "value",
                       m: int = 12) -> DataFrame:
    return _tested(df, keys, ts, value, lambda x: U.canova_hansen(x, m),
                   "n long, lags int, statistic double, seasonal_d int, status string")


def acf_table(df: DataFrame, keys: list[str], ts: str = "period_date", value: str = "value", nlags: int = 48) -> DataFrame:
    """Autocorrelations with the whole-series mean and denominator, lags 0..min(nlags, n - 1).

    A series' lagged products are summed while it is one row, so that the panel
    is neither sorted nor widened by a column for each lag.  The Bartlett band
    needs the running sum of squares over the lags before.
    """
    @F.pandas_udf("sums array<double>, prior array<double>")
    def lagged(values: pd.Series) -> pd.DataFrame:
        found = []
        for x in values:
            d = x - x.mean()
            sums = np.array([d[k:] @ d[:len(d) - k] for k in range(min(nlags, len(d) - 1) + 1)])
            squares = (sums[1:] / sums[0]) ** 2 if sums[0] else np.zeros(len(sums) - 1)
            found.append((sums, np.concatenate(([0.0, 0.0], np.cumsum(squares)))[:len(sums)]))
        return pd.DataFrame(found, columns=["sums", "prior"])

    x = F.col("_rows.value")
    series = whole_series(df, keys, ts, value).filter(F.size("_rows") > 0).select(
        *keys, F.size("_rows").cast("long").alias("_n"), (F.array_min(x) == F.array_max(x)).alias("_flat"), lagged(x).alias("_l"))
    lags = series.select(*keys, "_n", "_flat", F.col("_l.sums")[0].alias("_all"), F.posexplode(F.arrays_zip("_l.sums", "_l.prior")).alias("lag", "_at"))
    prior = F.when(F.col("_flat"), 0.0).otherwise(F.col("_at.prior"))
    return lags.select(
        *keys, F.col("lag").cast("int").alias("lag"),
        F.when(~F.col("_flat"), F.try_divide(F.col("_at.sums"), F.col("_all"))).alias("acf"),
        (F.lit(Z95) / F.sqrt(F.col("_n"))).alias("band_simple"),
        F.when(F.col("lag") >= 1, F.lit(Z95) * F.sqrt((F.lit(1.0) + 2.0 * prior) / F.col("_n"))).alias("band_bartlett"),
        "_n",
    )


def ljung_box(acf: DataFrame, keys: list[str], max_lag: int = 24) -> DataFrame:
    """Ljung-Box Q at lags 1..min(max_lag, n - 1) from an ``acf_table`` result (which carries ``_n``)."""
    rows = acf.filter((F.col("lag") >= 1) & (F.col("lag") <= max_lag))
    n = F.col("_n").cast("double")
    term = F.col("acf") * F.col("acf") / (n - F.col("lag"))
    w = Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    q = n * (n + 2.0) * F.sum(term).over(w)
    with_q = rows.select(*keys, "lag", F.when(F.col("acf").isNotNull(), q).alias("q"))
    return with_q.withColumn("p_value", chi2_upper_p(F.col("q"), F.col("lag")))


def correlation_band(r, p) -> F.Column:
    """Five strength labels of a correlation, given only when ``p < 0.05``."""
    label = (F.when(r >= 0.70, F.lit("strong_positive"))
             .when(r >= 0.10, F.lit("medium_weak_positive"))
             .when(r > -0.10, F.lit("negligible"))
             .when(r > -0.70, F.lit("medium_weak_negative"))
             .otherwise(F.lit("strong_negative")))
    return F.when(p.isNotNull() & (p < 0.05) & r.isNotNull(), label)


def pearson_screen(wide: DataFrame, keys: list[str], y: str, xs: list[str]) -> DataFrame:
    """Correlation of ``y`` with each regressor, its two-sided p-value and strength band.

    The wide table is unpivoted to (keys, regressor, y, x) so one aggregation
    covers every regressor.
    """
    long = wide.select(*keys, F.col(y).alias("_y"), F.inline(F.array(*[
        F.struct(F.lit(x).alias("regressor"), F.col(x).alias("_x")) for x in xs])))
    pairs = long.filter(F.col("_y").isNotNull() & F.col("_x").isNotNull())
    agg = pairs.groupBy(*keys, "regressor").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_samp("_y", "_x").alias("_c"), F.stddev_samp("_y").alias("_sy"), F.stddev_samp("_x").alias("_sx"))
    r = F.when((F.col("n") >= 3) & (F.col("_sy") > 0) & (F.col("_sx") > 0),
               F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("_c") / (F.col("_sy") * F.col("_sx")))))
    with_r = agg.select(*keys, "regressor", "n", r.alias("r"))
    t = F.col("r") * F.sqrt(F.try_divide(F.col("n") - 2.0, F.lit(1.0) - F.col("r") * F.col("r")))
    p = F.when(F.abs(F.col("r")) >= 1.0, F.lit(0.0)).otherwise(t_two_sided_p(t, F.col("n") - 2.0))
    with_p = with_r.withColumn("p_value", F.when(F.col("r").isNotNull(), p))
    return with_p.withColumn("band", correlation_band(F.col("r"), F.col("p_value")))


def stationarity_verdict(adf: DataFrame, kpss: DataFrame, keys: list[str]) -> DataFrame:
    """Four-way class from the ADF and KPSS p-values, with the differencing order and trend."""
    a = adf.select(*keys, F.col("p_value").alias("adf_p_value"))
    k = kpss.select(*keys, F.col("p_value").alias("kpss_p_value"))
    both = a.join(k, keys, "full")
    adf_ok = F.col("adf_p_value") <= 0.05
    kpss_ok = F.col("kpss_p_value") > 0.05
    known = F.col("adf_p_value").isNotNull() & F.col("kpss_p_value").isNotNull()
    verdict = F.when(known, F.when(adf_ok & kpss_ok, F.lit("stationary"))
                     .when(~adf_ok & ~kpss_ok, F.lit("non_stationary"))
                     .when(adf_ok, F.lit("difference_stationary"))
                     .otherwise(F.lit("trend_stationary")))
    d = F.when(known, F.when(kpss_ok, F.lit(0)).otherwise(F.lit(1)))
    trend = F.when(known, F.when(~adf_ok & kpss_ok, F.lit("t")).otherwise(F.lit("n")))
    return both.select(*keys, "adf_p_value", "kpss_p_value", verdict.alias("verdict"), d.cast("int").alias("d"),
                       trend.alias("trend"))
