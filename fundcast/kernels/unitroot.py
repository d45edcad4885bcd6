"""Per-series stationarity and seasonality tests (numpy only).

* ADF: Dickey and Fuller (1979) with lag choice by AIC on a common sample;
  p-value from MacKinnon's (1994) regression-surface approximation for the
  constant-only case.
* KPSS: Kwiatkowski, Phillips, Schmidt and Shin (1992) level test with the
  Hobijn, Franses and Ooms (1998) automatic bandwidth.
* Canova and Hansen (1995): seasonal stability of Fourier seasonal terms.
"""

from __future__ import annotations

import math

import numpy as np

from fundcast.kernels.distributions import normal_cdf

# MacKinnon (1994) approximate p-value surface, constant-only ADF regression:
# small-sample polynomial below -1.61, large-sample polynomial above it.
ADF_SMALLP = (2.1659, 1.4412, 0.038269)
ADF_LARGEP = (1.7339, 0.93202, -0.12745, -0.010368)
ADF_SMALLP_BOUND = -1.61
ADF_TAU_MIN, ADF_TAU_MAX = -18.83, 2.74

# KPSS level-test critical values and their upper-tail probabilities.
KPSS_CRIT = (0.347, 0.463, 0.574, 0.739)
KPSS_PVALS = (0.10, 0.05, 0.025, 0.01)

# Canova-Hansen 5% critical value for monthly data (m = 12).
CH_CRIT_M12 = 2.7391662


def _ols(y: np.ndarray, x: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    return beta, resid, rank


def _is_constant(x: np.ndarray) -> bool:
    return bool(np.all(x == x[0]))


def adf_pvalue(stat: float) -> float:
    if stat > ADF_TAU_MAX:
        return 1.0
    if stat < ADF_TAU_MIN:
        return 0.0
    if stat <= ADF_SMALLP_BOUND:
        c = ADF_SMALLP
        z = c[0] + c[1] * stat + c[2] * stat ** 2
    else:
        c = ADF_LARGEP
        z = c[0] + c[1] * stat + c[2] * stat ** 2 + c[3] * stat ** 3
    return normal_cdf(z)


def _adf_design(x: np.ndarray, lags: int, maxlag: int | None):
    """Rows t (0-based index into dx) used, y = dx_t, X = [1, x_{t-1}, dx_{t-1..t-lags}]."""
    dx = np.diff(x)
    start = (maxlag if maxlag is not None else lags)
    rows = np.arange(start, len(dx))
    cols = [np.ones(len(rows)), x[rows]]
    for k in range(1, lags + 1):
        cols.append(dx[rows - k])
    return dx[rows], np.column_stack(cols)


def adf(x: np.ndarray) -> dict:
    """ADF test with a constant; returns n_obs, used_lag, statistic, p_value (NULLs when not defined)."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    empty = {"n_obs": None, "used_lag": None, "statistic": None, "p_value": None}
    if n < 12 or _is_constant(x):
        return empty
    maxlag = min(int(math.ceil(12.0 * (n / 100.0) ** 0.25)), n // 2 - 2)
    if maxlag < 0:
        return empty
    best = None
    for p in range(maxlag + 1):
        y, X = _adf_design(x, p, maxlag)
        nobs = len(y)
        if nobs <= X.shape[1]:
            continue
        _, resid, _ = _ols(y, X)
        ssr = float(resid @ resid)
        if ssr <= 0:
            continue
        llf = -nobs / 2.0 * (math.log(2 * math.pi) + math.log(ssr / nobs) + 1.0)
        aic = -2.0 * llf + 2.0 * X.shape[1]
        if best is None or aic < best[0]:
            best = (aic, p)
    if best is None:
        return empty
    p = best[1]
    y, X = _adf_design(x, p, None)
    nobs, k = X.shape
    if nobs <= k:
        return empty
    beta, resid, rank = _ols(y, X)
    if rank < k:
        return empty
    sigma2 = float(resid @ resid) / (nobs - k)
    cov = sigma2 * np.linalg.inv(X.T @ X)
    se = math.sqrt(cov[1, 1]) if cov[1, 1] > 0 else float("nan")
    stat = float(beta[1] / se) if se and math.isfinite(se) else None
    if stat is None or not math.isfinite(stat):
        return empty
    return {"n_obs": int(nobs), "used_lag": int(p), "statistic": stat, "p_value": adf_pvalue(stat)}


def _autocov(e: np.ndarray, j: int) -> float:
    n = len(e)
    return float(e[j:] @ e[:n - j]) / n


def kpss_pvalue(stat: float) -> float:
    return float(np.interp(stat, KPSS_CRIT, KPSS_PVALS))


def kpss(x: np.ndarray, lags: int | None = None) -> dict:
    """KPSS level-stationarity test; ``lags=None`` chooses the bandwidth automatically."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    empty = {"n": n, "lags": None, "statistic": None, "p_value": None}
    if n < 3 or _is_constant(x):
        return empty
    e = x - x.mean()
    if lags is None:
        c = int(math.floor(n ** (2.0 / 9.0)))
        g = [_autocov(e, j) for j in range(c + 1)]
        s0 = g[0] + 2.0 * sum(g[1:])
        s1 = 2.0 * sum(j * g[j] for j in range(1, c + 1))
        gamma = 1.1447 * (n * (s1 / s0) ** 2) ** (1.0 / 3.0) if s0 != 0 else 0.0
        lags = min(n - 1, int(math.floor(gamma)))
    s2 = _autocov(e, 0) + 2.0 * sum((1.0 - j / (lags + 1.0)) * _autocov(e, j) for j in range(1, lags + 1))
    if s2 <= 0:
        return empty
    s = np.cumsum(e)
    stat = float(s @ s) / (n * n * s2)
    return {"n": n, "lags": int(lags), "statistic": stat, "p_value": kpss_pvalue(stat)}


def _fourier_terms(n: int, m: int) -> np.ndarray:
    t = np.arange(1, n + 1, dtype=float)
    cols = []
    for i in range(1, m // 2 + 1):
        cols.append(np.cos(2.0 * math.pi * i * t / m))
        cols.append(np.sin(2.0 * math.pi * i * t / m))
    return np.column_stack(cols)[:, : m - 1]


def canova_hansen(x: np.ndarray, m: int = 12) -> dict:
    """Canova-Hansen statistic and the implied seasonal differencing order (0 or 1)."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    if n < 2 * m + 5 or _is_constant(x):
        return {"n": n, "lags": None, "statistic": None, "seasonal_d": 0, "status": "too_short" if n < 2 * m + 5 else "constant"}
    R = _fourier_terms(n, m)
    X = np.column_stack([np.ones(n), R])
    _, resid, _ = _ols(x, X)
    Fa = R * resid[:, None]
    Fh = np.cumsum(Fa, axis=0)
    lags = int(round(m * (n / 100.0) ** 0.25))
    omega = Fa.T @ Fa
    for k in range(1, lags + 1):
        wk = 1.0 - k / (lags + 1.0)
        g = Fa[k:].T @ Fa[:-k]
        omega = omega + wk * (g + g.T)
    omega = omega / n
    try:
        stat = float(np.trace(np.linalg.solve(omega, Fh.T @ Fh))) / (n * n)
    except np.linalg.LinAlgError:
        return {"n": n, "lags": lags, "statistic": None, "seasonal_d": 0, "status": "singular"}
    crit = CH_CRIT_M12 if m == 12 else None
    d = int(stat > crit) if crit is not None else None
    return {"n": n, "lags": lags, "statistic": stat, "seasonal_d": d, "status": "ok"}
