"""Per-series ARIMA-family estimation and forecasting (numpy only).

* Regression with AR(1) errors: ``y_t = b'x_t + u_t``, ``u_t = delta t + phi
  u_(t-1) + e_t``, fitted by conditional least squares (sum of e_t^2 over
  t >= 2).  For fixed ``phi`` the model is linear in (b, delta), so the
  fit profiles ``phi`` (grid, then golden-section refinement) and solves
  (b, delta) by least squares.  Standard errors are the heteroskedasticity-
  robust sandwich of the nonlinear least-squares problem.
* Automatic ARIMA in the spirit of Hyndman and Khandakar (2008): the
  differencing order from repeated KPSS tests, then a stepwise search over
  (p, q) on AIC, each candidate fitted by conditional sum of squares.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

from fundcast.kernels.unitroot import kpss

Z975 = 1.959964


# --------------------------------------------------------------------------- regression with AR(1) errors

def _profile(phi: float, y: np.ndarray, X: np.ndarray, t: np.ndarray, trend: bool):
    ys = y[1:] - phi * y[:-1]
    Z = X[1:] - phi * X[:-1]
    if trend:
        Z = np.column_stack([Z, t[1:]])
    coef, _, rank, _ = np.linalg.lstsq(Z, ys, rcond=None)
    e = ys - Z @ coef
    return float(e @ e), coef, rank, Z.shape[1]


def _golden(f, lo: float, hi: float, iters: int = 50) -> float:
    g = (math.sqrt(5.0) - 1.0) / 2.0
    a, b = lo, hi
    c, d = b - g * (b - a), a + g * (b - a)
    fc, fd = f(c), f(d)
    for _ in range(iters):
        if fc < fd:
            b, d, fd = d, c, fc
            c = b - g * (b - a)
            fc = f(c)
        else:
            a, c, fc = c, d, fd
            d = a + g * (b - a)
            fd = f(d)
    return (a + b) / 2.0


def _squares_left(y: np.ndarray, X: np.ndarray, t: np.ndarray, trend: bool) -> Callable[[np.ndarray], np.ndarray]:
    """``_profile``'s sum of squares for many values of ``phi`` at once.

    One orthogonal reduction leaves a dozen rows of the series and keeps all
    sums of squares.  The triangle of a further one for each ``phi`` ends in the
    root of what no coefficients explain, unless the columns depend on each other.
    """
    ones = [t[1:, None]] if trend else []
    width = X.shape[1] + len(ones) + 1
    rows = np.linalg.qr(np.hstack([X[1:], *ones, y[1:, None], X[:-1], *[0 * c for c in ones], y[:-1, None]]), mode="r")
    now, before = rows[:, :width], rows[:, width:]

    def left(phis: np.ndarray) -> np.ndarray:
        triangle = np.linalg.qr(now - phis[:, None, None] * before, mode="r")
        found, own = triangle[:, -1, -1] ** 2, np.abs(np.diagonal(triangle, axis1=1, axis2=2))
        whole = np.linalg.norm(now, axis=0) + np.abs(phis)[:, None] * np.linalg.norm(before, axis=0)
        for i in np.flatnonzero((own <= 1e-9 * whole)[:, :-1].any(axis=1)):
            found[i] = _profile(phis[i], y, X, t, trend)[0]
        return found

    return left


def fit_ar1_errors(y: np.ndarray, X: np.ndarray, trend: bool) -> dict:
    """Conditional least squares fit; returns status, beta, delta, phi, sigma2, std errors and residuals."""
    y = np.asarray(y, dtype=float)
    X = np.asarray(X, dtype=float)
    n, k = X.shape
    n_params = k + int(trend) + 1
    if n - 1 <= n_params:
        return {"status": "too_short"}
    t = np.arange(1, n + 1, dtype=float)

    squares_left = _squares_left(y, X, t, trend)
    reach = 2.0
    while True:  # phi is unconstrained: widen the grid until its best value lies inside
        grid = np.linspace(-reach, reach, 401)
        i = int(np.argmin(squares_left(grid)))
        if 0 < i < len(grid) - 1 or reach > 1e6:
            break
        reach *= 4.0
    lo, hi = grid[max(i - 1, 0)], grid[min(i + 1, len(grid) - 1)]
    phi = _golden(lambda phi: _profile(phi, y, X, t, trend)[0], lo, hi)
    _, coef, rank, ncoef = _profile(phi, y, X, t, trend)
    if rank < ncoef:
        return {"status": "singular"}
    beta = coef[:k]
    delta = float(coef[k]) if trend else 0.0
    u = y - X @ beta
    e = u[1:] - delta * t[1:] - phi * u[:-1]
    # Jacobian of e with respect to (beta, delta, phi).
    J = [-(X[1:] - phi * X[:-1])]
    if trend:
        J.append(-t[1:, None])
    J.append(-u[:-1, None])
    J = np.column_stack(J)
    bread = J.T @ J
    try:
        bread_inv = np.linalg.inv(bread)
    except np.linalg.LinAlgError:
        return {"status": "singular"}
    meat = (J * (e ** 2)[:, None]).T @ J
    cov = bread_inv @ meat @ bread_inv
    se = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    sigma2 = float(np.mean(e ** 2))
    sigma2_se = float(np.sqrt(np.mean((e ** 2 - sigma2) ** 2) / len(e)))
    return {
        "status": "ok", "beta": beta, "delta": delta, "phi": float(phi), "sigma2": sigma2,
        "beta_se": se[:k], "delta_se": float(se[k]) if trend else None, "phi_se": float(se[-1]),
        "sigma2_se": sigma2_se, "resid": e, "n": n,
    }


def forecast_ar1_errors(beta: np.ndarray, delta: float, phi: float, sigma2: float, d: int,
                        y_hist: np.ndarray, X_hist: np.ndarray, X_future: np.ndarray, n_model: int):
    """Multi-step mean and standard error given future regressors (treated as known).

    ``n_model`` is the number of rows the model was fitted on (after
    differencing), so the trend index continues at ``n_model + h``.
    """
    H = len(X_future)
    if H == 0:
        return np.array([]), np.array([])
    if d == 0:
        u_prev = y_hist[-1] - X_hist[-1] @ beta
        xs = X_future
    else:
        u_prev = (y_hist[-1] - y_hist[-2]) - (X_hist[-1] - X_hist[-2]) @ beta
        xs = np.diff(np.vstack([X_hist[-1:], X_future]), axis=0)
    means = np.empty(H)
    for h in range(1, H + 1):
        u = delta * (n_model + h) + phi * u_prev
        means[h - 1] = xs[h - 1] @ beta + u
        u_prev = u
    if d == 1:
        means = y_hist[-1] + np.cumsum(means)
    j = np.arange(H)
    if d == 0:
        psi = phi ** j
    else:
        psi = np.cumsum(phi ** j)
    se = np.sqrt(sigma2 * np.cumsum(psi ** 2))
    return means, se


# --------------------------------------------------------------------------- automatic ARIMA

def _lags(x: np.ndarray, lags: int, n: int) -> np.ndarray:
    """The last ``n`` values of ``x`` shifted by 1 to ``lags``, one column each; 0 before the start."""
    padded = np.concatenate((np.zeros(lags), x))
    return np.column_stack([padded[len(padded) - n - i:len(padded) - i] for i in range(1, lags + 1)]) if lags else np.zeros((n, 0))


def _css_residuals(w: np.ndarray, c: float, ar: np.ndarray, ma: np.ndarray, slopes: bool = False):
    """Errors of an ARMA model after its first ``len(ar)`` values, and on request their slopes by (c, ar, ma).

    Each error holds the moving-average part of those before it.  Undoing that
    is one weighted sum over the past, with the weights ``echo``.
    """
    n = len(w) - len(ar)
    past, weights, echo = _lags(w, len(ar), n), np.concatenate(([1.0], ma)), np.ones(1)
    with np.errstate(over="ignore", invalid="ignore"):
        while len(ma) and len(echo) < n:  # the inverse of a power series: each step doubles the exact terms
            size = 2 * len(echo)
            error = -np.convolve(weights, echo)[:size]
            error[0] += 2.0
            echo = np.convolve(echo, error)[:size]
            echo = np.concatenate((echo, np.zeros(size - len(echo))))
        undo = (lambda x: np.convolve(x, echo[:n])[:n]) if len(ma) else (lambda x: x)
        e = undo(w[len(ar):] - c - past @ ar)
        if not slopes:
            return e
        return e, -np.column_stack([undo(x) for x in (np.ones(n), *past.T, *_lags(e, len(ma), n).T)])


def _roots_ok(coefs: np.ndarray, sign: float) -> bool:
    """All roots of 1 -/+ sum(c_i z^i) outside the unit circle."""
    if len(coefs) == 0:
        return True
    poly = np.concatenate([[1.0], sign * coefs])[::-1]
    roots = np.roots(poly)
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6))


def _hannan_rissanen(w: np.ndarray, p: int, q: int, const: bool) -> np.ndarray:
    n = len(w)
    m = min(max(p, q) + 8, n // 3)
    e = np.zeros(n)
    if q > 0 and m > 0:
        rows = np.arange(m, n)
        Z = np.column_stack([np.ones(len(rows))] + [w[rows - i] for i in range(1, m + 1)])
        coef = np.linalg.lstsq(Z, w[rows], rcond=None)[0]
        e[rows] = w[rows] - Z @ coef
    start = max(p, q + (m if q > 0 else 0))
    rows = np.arange(start, n)
    cols = ([np.ones(len(rows))] if const else []) + [w[rows - i] for i in range(1, p + 1)] + \
           [e[rows - j] for j in range(1, q + 1)]
    if not cols or len(rows) <= len(cols):
        return np.zeros(int(const) + p + q)
    return np.linalg.lstsq(np.column_stack(cols), w[rows], rcond=None)[0]


def fit_arma_css(w: np.ndarray, p: int, q: int, const: bool, iters: int = 50) -> dict | None:
    """ARMA(p, q) by conditional sum of squares (Levenberg-Marquardt from Hannan-Rissanen starts)."""
    k = int(const) + p + q
    n_eff = len(w) - p
    if n_eff <= k + 2:
        return None

    def unpack(theta):
        c = theta[0] if const else 0.0
        return c, theta[int(const):int(const) + p], theta[int(const) + p:]

    def resid(theta, slopes=False):
        return _css_residuals(w, *unpack(theta), slopes)

    theta = _hannan_rissanen(w, p, q, const) if k > 0 else np.zeros(0)
    if k > 0:
        _, _, ma0 = unpack(theta)
        if not _roots_ok(ma0, 1.0):
            theta[int(const) + p:] = 0.0
    e = resid(theta)
    ssr = float(e @ e)
    lam = 1e-3
    for _ in range(iters if k > 0 else 0):
        J = resid(theta, slopes=True)[1][:, 0 if const else 1:]
        g = J.T @ e
        A = J.T @ J
        improved = False
        for _ in range(10):
            try:
                step = np.linalg.solve(A + lam * np.diag(np.diag(A) + 1e-12), -g)
            except np.linalg.LinAlgError:
                lam *= 10
                continue
            cand = theta + step
            ec = resid(cand)
            sc = float(ec @ ec)
            if np.isfinite(sc) and sc < ssr:
                theta, e, ssr_old, ssr = cand, ec, ssr, sc
                lam = max(lam / 10, 1e-9)
                improved = True
                break
            lam *= 10
        if not improved or abs(ssr_old - ssr) <= 1e-10 * max(ssr, 1e-12):
            break
    c, ar, ma = unpack(theta)
    if not (_roots_ok(ar, -1.0) and _roots_ok(ma, 1.0)) or not np.isfinite(ssr) or ssr <= 0:
        return None
    sigma2 = ssr / n_eff
    llf = -n_eff / 2.0 * (math.log(2 * math.pi * sigma2) + 1.0)
    aic = -2.0 * llf + 2.0 * (k + 1)
    return {"p": p, "q": q, "const": const, "c": float(c), "ar": ar, "ma": ma, "sigma2": sigma2, "aic": aic,
            "resid": e}


def ndiffs_kpss(x: np.ndarray, alpha: float = 0.05, max_d: int = 2) -> int:
    d = 0
    cur = np.asarray(x, dtype=float)
    while d < max_d:
        res = kpss(cur)
        if res["p_value"] is None or res["p_value"] >= alpha:
            break
        cur = np.diff(cur)
        d += 1
    return d


def auto_arima(x: np.ndarray, max_p: int = 5, max_q: int = 5) -> dict | None:
    """Stepwise search of non-seasonal ARIMA(p, d, q) on AIC."""
    x = np.asarray(x, dtype=float)
    d = ndiffs_kpss(x)
    w = np.diff(x, n=d) if d else x
    if len(w) < 8 or np.all(w == w[0]):
        return {"p": 0, "d": d, "q": 0, "const": False, "c": 0.0, "ar": np.zeros(0), "ma": np.zeros(0),
                "sigma2": 0.0, "aic": None, "resid": np.zeros(0), "x": x}
    allow_const = d < 2
    cache: dict = {}

    def fit(p, q, const):
        key = (p, q, const)
        if key not in cache:
            cache[key] = fit_arma_css(w, p, q, const) if 0 <= p <= max_p and 0 <= q <= max_q else None
        return cache[key]

    def score(m):
        return m["aic"] if m is not None else math.inf

    starts = [(2, 2), (0, 0), (1, 0), (0, 1)]
    best = None
    for p, q in starts:
        m = fit(p, q, allow_const)
        if score(m) < score(best):
            best = m
    if best is None:
        best = fit(0, 0, False)
    if best is None:
        return None
    while True:
        p, q, const = best["p"], best["q"], best["const"]
        moves = [(p + dp, q + dq, const) for dp in (-1, 0, 1) for dq in (-1, 0, 1) if (dp, dq) != (0, 0)]
        if allow_const:
            moves.append((p, q, not const))
        cand = min((fit(*mv) for mv in moves), key=score)
        if score(cand) < score(best) - 1e-9:
            best = cand
        else:
            break
    best = dict(best)
    best["d"] = d
    best["x"] = x
    return best


def arima_forecast(model: dict, horizon: int) -> np.ndarray:
    """Mean forecasts of an ``auto_arima`` result, future innovations set to zero."""
    x = model["x"]
    d = model["d"]
    w = np.diff(x, n=d) if d else x.copy()
    ar, ma, c = model["ar"], model["ma"], model["c"]
    p, q = len(ar), len(ma)
    e = np.zeros(len(w))
    res = model.get("resid")
    if res is not None and len(res):
        e[len(w) - len(res):] = res
    hist_w = list(w)
    hist_e = list(e)
    out = []
    for _ in range(horizon):
        pred = c + sum(ar[i] * hist_w[-1 - i] for i in range(p)) + sum(ma[j] * hist_e[-1 - j] for j in range(q))
        hist_w.append(pred)
        hist_e.append(0.0)
        out.append(pred)
    f = np.array(out)
    levels = [x]
    for _ in range(d):
        levels.append(np.diff(levels[-1]))
    for k in range(d, 0, -1):
        f = levels[k - 1][-1] + np.cumsum(f)
    return f
