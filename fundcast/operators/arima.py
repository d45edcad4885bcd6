"""ARIMA-family models over panels: one model per series, fitted in parallel.

Each series' rows go to one grouped pandas UDF call (``applyInPandas``);
the fitted parameters come back as a small table keyed by series, which later
steps join to forecast horizons.  Groups are bounded by the calendar length
of a series, and parallelism grows with the number of series.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast.functions.stats import normal_cdf
from fundcast.kernels import arima as K
from fundcast.kernels.distributions import chi2_sf
from fundcast.operators.windows import spread_by_key

FIT_FIELDS = [
    ("status", T.StringType()), ("d", T.IntegerType()), ("trend", T.StringType()), ("n_model", T.LongType()),
    ("n_train", T.LongType()), ("delta", T.DoubleType()), ("delta_se", T.DoubleType()), ("phi", T.DoubleType()),
    ("phi_se", T.DoubleType()), ("sigma2", T.DoubleType()), ("sigma2_se", T.DoubleType()),
]


def _fit_schema(keys_schema: list[T.StructField], xs: list[str]) -> T.StructType:
    fields = list(keys_schema) + [T.StructField(n, t) for n, t in FIT_FIELDS]
    for x in xs:
        fields += [T.StructField(f"b_{x}", T.DoubleType()), T.StructField(f"se_{x}", T.DoubleType())]
    return T.StructType(fields)


def _design(pdf: pd.DataFrame, y: str, xs: list[str], d: int):
    yv = pdf[y].to_numpy(dtype=float)
    X = pdf[xs].to_numpy(dtype=float)
    if d == 1:
        return np.diff(yv), np.diff(X, axis=0)
    return yv, X


def _fit(pdf: pd.DataFrame, y: str, xs: list[str]) -> dict:
    """The fitted parameters of one series in date order, by column of the fit table."""
    d, trend = int(pdf["d"].iloc[0]), str(pdf["trend"].iloc[0])
    yv, X = _design(pdf, y, xs, d)
    res = K.fit_ar1_errors(yv, X, trend == "t") if len(yv) > 0 else {"status": "too_short"}
    row = {"d": d, "trend": trend, "n_train": len(pdf), "n_model": len(yv), "status": res["status"]}
    if res["status"] == "ok":
        row |= {c: res[c] for c in ("delta_se", "phi", "phi_se", "sigma2", "sigma2_se")}
        row["delta"] = res["delta"] if trend == "t" else None
        for i, x in enumerate(xs):
            row |= {f"b_{x}": float(res["beta"][i]), f"se_{x}": float(res["beta_se"][i])}
    return row


def fit_regression_ar1(train: DataFrame, keys: list[str], y: str, xs: list[str], ts: str = "period_date") -> DataFrame:
    """One row per series with the fitted regression-with-AR(1)-errors parameters.

    ``train`` carries per-row ``d`` (0 or 1) and ``trend`` ('n' or 't').
    """
    schema = _fit_schema([train.schema[k] for k in keys], xs)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        row = {k: pdf[k].iloc[0] for k in keys} | _fit(pdf.sort_values(ts), y, xs)
        return pd.DataFrame([row]).reindex(columns=schema.fieldNames())

    cols = [*keys, ts, y, *xs, "d", "trend"]
    return spread_by_key(train.select(*cols), keys).groupBy(*keys).applyInPandas(run, schema)


def refit_from_every_origin(rows: DataFrame, keys: list[str], y: str, xs: list[str], ts: str = "period_date") -> DataFrame:
    """One row per series and ``origin``, a row of split 'test': the model fitted on all rows before it, and its forecasts from there on.

    ``last_y`` is the value before the origin.  ``ahead`` has the origin's row
    and every later one, with ``actual`` and ``forecast``; it is NULL unless the
    fit is 'ok'.  A series' rows and origins are both bounded by its calendar.
    """
    ahead = T.StructType([T.StructField(ts, T.DateType()), T.StructField("actual", T.DoubleType()), T.StructField("forecast", T.DoubleType())])
    fit_fields = _fit_schema([rows.schema[k] for k in keys], xs).fields
    schema = T.StructType([*fit_fields, T.StructField("origin", T.DateType()), T.StructField("last_y", T.DoubleType()),
                           T.StructField("ahead", T.ArrayType(ahead))])

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts, ignore_index=True)
        yv, X, found = pdf[y].to_numpy(float), pdf[xs].to_numpy(float), []
        for i in np.flatnonzero(pdf["split"] == "test"):
            fit = _fit(pdf[:i], y, xs) if i else {"status": "too_short"}
            row = {k: pdf[k].iloc[0] for k in keys} | fit | {"origin": pdf[ts][i], "last_y": yv[i - 1] if i else None}
            if fit["status"] == "ok":
                means, _ = K.forecast_ar1_errors(np.array([fit[f"b_{x}"] for x in xs]), fit["delta"] or 0.0, fit["phi"], fit["sigma2"],
                                                 fit["d"], yv[:i], X[:i], X[i:], fit["n_model"])
                row["ahead"] = [{ts: t, "actual": a, "forecast": f} for t, a, f in zip(pdf[ts][i:], yv[i:], means)]
            found.append(row)
        return pd.DataFrame(found, columns=schema.fieldNames())

    cols = [*keys, ts, y, *xs, "d", "trend", "split"]
    return spread_by_key(rows.select(*cols), keys).groupBy(*keys).applyInPandas(run, schema)


def parameter_table(fits: DataFrame, keys: list[str], xs: list[str]) -> DataFrame:
    """Long (keys, term, estimate, std_err, status) view of the fits."""
    entries = [F.struct(F.lit(x).alias("term"), F.col(f"b_{x}").alias("estimate"), F.col(f"se_{x}").alias("std_err"))
               for x in xs]
    entries.append(F.when(F.col("trend") == "t", F.struct(F.lit("trend").alias("term"), F.col("delta").alias("estimate"),
                                                          F.col("delta_se").alias("std_err"))))
    entries.append(F.struct(F.lit("ar1").alias("term"), F.col("phi").alias("estimate"), F.col("phi_se").alias("std_err")))
    entries.append(F.struct(F.lit("sigma2").alias("term"), F.col("sigma2").alias("estimate"),
                            F.col("sigma2_se").alias("std_err")))
    terms = F.filter(F.array(*entries), lambda e: e.isNotNull())
    return fits.select(*keys, "status", F.inline(terms)).select(*keys, "term", "estimate", "std_err", "status")


def coefficient_significance(parameters: DataFrame, keys: list[str]) -> DataFrame:
    """z statistic, two-sided p-value and 95% interval of every term of the fitted series in ``parameters``.

    All four are NULL for a term whose standard error is missing or 0.
    """
    known = parameters.filter(F.col("status") == "ok").withColumn("_se", F.when(F.col("std_err") > 0, F.col("std_err")))
    half = F.lit(1.959964) * F.col("_se")
    return known.withColumn("z", F.try_divide("estimate", "_se")).select(
        *keys, "term", "estimate", "std_err", "z", (2 * normal_cdf(-F.abs("z"))).alias("p_value"),
        (F.col("estimate") - half).alias("ci_lower"), (F.col("estimate") + half).alias("ci_upper"))


def fit_summary(train: DataFrame, keys: list[str], y: str, xs: list[str], ts: str = "period_date",
                lb_lag: int = 10) -> DataFrame:
    """Per series: log-likelihood, AIC, BIC, residual moments, Jarque-Bera and Ljung-Box checks."""
    fields = [train.schema[k] for k in keys] + [
        T.StructField("n_obs", T.LongType()), T.StructField("k", T.IntegerType()),
        T.StructField("log_likelihood", T.DoubleType()), T.StructField("aic", T.DoubleType()),
        T.StructField("bic", T.DoubleType()), T.StructField("skew", T.DoubleType()),
        T.StructField("kurtosis", T.DoubleType()), T.StructField("jarque_bera", T.DoubleType()),
        T.StructField("jb_p_value", T.DoubleType()), T.StructField("ljung_box_q", T.DoubleType()),
        T.StructField("lb_p_value", T.DoubleType())]
    schema = T.StructType(fields)
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        d = int(pdf["d"].iloc[0])
        trend = str(pdf["trend"].iloc[0]) == "t"
        yv, X = _design(pdf, y, xs, d)
        res = K.fit_ar1_errors(yv, X, trend) if len(yv) > 0 else {"status": "too_short"}
        if res["status"] != "ok":
            return pd.DataFrame(columns=names)
        e = res["resid"]
        n = len(e)
        k = len(xs) + int(trend) + 2
        s2 = res["sigma2"]
        llf = -n / 2.0 * (math.log(2 * math.pi * s2) + 1.0)
        c = e - e.mean()
        m2 = float(np.mean(c ** 2))
        skew = float(np.mean(c ** 3)) / m2 ** 1.5 if m2 > 0 else None
        kurt = float(np.mean(c ** 4)) / m2 ** 2 if m2 > 0 else None
        jb = n / 6.0 * (skew ** 2 + (kurt - 3.0) ** 2 / 4.0) if skew is not None else None
        denom = float(c @ c)
        q = None
        if denom > 0 and n > lb_lag:
            r = np.array([float(c[j:] @ c[:n - j]) / denom for j in range(1, lb_lag + 1)])
            q = float(n * (n + 2) * np.sum(r ** 2 / (n - np.arange(1, lb_lag + 1))))
        row = {kk: pdf[kk].iloc[0] for kk in keys}
        row.update({"n_obs": n, "k": k, "log_likelihood": llf, "aic": 2 * k - 2 * llf, "bic": k * math.log(n) - 2 * llf,
                    "skew": skew, "kurtosis": kurt, "jarque_bera": jb,
                    "jb_p_value": chi2_sf(jb, 2) if jb is not None else None,
                    "ljung_box_q": q, "lb_p_value": chi2_sf(q, lb_lag) if q is not None else None})
        return pd.DataFrame([row]).reindex(columns=names)

    cols = [*keys, ts, y, *xs, "d", "trend"]
    return spread_by_key(train.select(*cols), keys).groupBy(*keys).applyInPandas(run, schema)


def forecast_regression_ar1(fits: DataFrame, history: DataFrame, future: DataFrame, keys: list[str], y: str,
                            xs: list[str], ts: str = "period_date") -> DataFrame:
    """Multi-step forecasts with standard errors for each series' future rows.

    ``history`` holds the training rows (only the last two are used), and
    ``future`` the horizon rows with known regressors.  Output per future
    row: step, mean, mean_se.
    """
    hist = history.select(*keys, ts, y, *xs).withColumn("_future", F.lit(False))
    w = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(ts).desc()))
    hist = hist.withColumn("_rn", w).filter(F.col("_rn") <= 2).drop("_rn")
    fut = future.select(*keys, ts, *xs).withColumn(y, F.lit(None).cast("double")).withColumn("_future", F.lit(True))
    rows = hist.unionByName(fut).join(fits.filter(F.col("status") == "ok"), keys)
    schema = T.StructType([rows.schema[k] for k in keys] + [
        T.StructField(ts, T.DateType()), T.StructField("step", T.IntegerType()),
        T.StructField("mean", T.DoubleType()), T.StructField("mean_se", T.DoubleType())])
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        h = pdf[~pdf["_future"]]
        f = pdf[pdf["_future"]]
        first = pdf.iloc[0]
        beta = np.array([float(first[f"b_{x}"]) for x in xs])
        delta = float(first["delta"]) if pd.notna(first["delta"]) else 0.0
        d = int(first["d"])
        if len(f) == 0 or len(h) < (2 if d == 1 else 1):
            return pd.DataFrame(columns=names)
        means, se = K.forecast_ar1_errors(beta, delta, float(first["phi"]), float(first["sigma2"]), d,
                                          h[y].to_numpy(dtype=float), h[xs].to_numpy(dtype=float),
                                          f[xs].to_numpy(dtype=float), int(first["n_model"]))
        out = f[keys + [ts]].copy()
        out["step"] = np.arange(1, len(f) + 1)
        out["mean"] = means
        out["mean_se"] = se
        return out.reindex(columns=names)

    return spread_by_key(rows, keys).groupBy(*keys).applyInPandas(run, schema)


def auto_arima_forecasts(series: DataFrame, keys: list[str], horizon: int, ts: str = "period_date",
                         value: str = "value") -> DataFrame:
    """Automatic non-seasonal ARIMA per series and ``horizon`` mean forecasts (step, forecast, order)."""
    schema = T.StructType([series.schema[k] for k in keys] + [
        T.StructField("step", T.IntegerType()), T.StructField("forecast", T.DoubleType()),
        T.StructField("p", T.IntegerType()), T.StructField("d", T.IntegerType()), T.StructField("q", T.IntegerType()),
        T.StructField("with_constant", T.BooleanType()), T.StructField("aic", T.DoubleType())])
    names = [f.name for f in schema.fields]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ts)
        x = pdf[value].to_numpy(dtype=float)
        model = K.auto_arima(x) if len(x) >= 3 else None
        if model is None:
            return pd.DataFrame(columns=names)
        fc = K.arima_forecast(model, horizon)
        out = pd.DataFrame({"step": np.arange(1, horizon + 1), "forecast": fc})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        out["p"], out["d"], out["q"] = len(model["ar"]), model["d"], len(model["ma"])
        out["with_constant"] = bool(model["const"])
        out["aic"] = model["aic"]
        return out.reindex(columns=names)

    src = series.filter(F.col(value).isNotNull()).select(*keys, ts, value)
    return spread_by_key(src, keys).groupBy(*keys).applyInPandas(run, schema)
