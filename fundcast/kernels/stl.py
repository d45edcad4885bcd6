"""Seasonal-trend decomposition by LOESS (Cleveland, Cleveland, McRae and Terpenning, 1990).

numpy only; many series of one length per call, one column each.  Follows the
published algorithm: an inner loop of cycle-subseries smoothing, a low-pass
filter of three moving averages and a LOESS pass, and trend smoothing; an outer
loop of bisquare robustness weights on |remainder| / (6 * median |remainder|).
Every smoother fits a local line (degree 1) and is evaluated at every point
(jump 1).  Its weights do not depend on the values smoothed, so they are worked
out once for each set of robustness weights.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Series decomposed together; their weights should fit the processor's cache.
SERIES_AT_ONCE = 32


def _loess(n: int, span: int, rw: np.ndarray | None, ends: bool = False) -> Callable[[np.ndarray], np.ndarray]:
    """A LOESS smoother of the columns of (n x series) tables, with a sliding window of ``span`` points.

    ``rw`` are robustness weights of the same shape.  With ``ends``, the lines
    are drawn out by one point before the first and one after the last.
    """
    size = min(span, n)
    xs = np.arange(1 - ends, n + 1 + ends)
    left = 1 + np.clip(xs - (span + 1) // 2, 0, n - size)
    j = left + np.arange(size)[:, None]  # 1-based positions: window x points
    h = np.maximum(xs - left, left + size - 1 - xs) + max(span - n, 0) // 2
    r = np.abs(j - xs)
    w = np.where(r <= 0.999 * h, np.where(r <= 0.001 * h, 1.0, (1.0 - (r / np.maximum(h, 1)) ** 3) ** 3), 0.0)[:, :, None]
    if rw is not None:
        w = w * rw[j - 1]
    total = w.sum(axis=0)
    ok = total > 0.0
    w = w / np.where(ok, total, 1.0)
    at, xs = j[:, :, None].astype(float), xs[:, None]
    a = (w * at).sum(axis=0)
    off = at - a
    c = (w * off * off).sum(axis=0)
    adjust = (h[:, None] > 0) & (np.sqrt(c) > 0.001 * (n - 1))
    w *= np.where(adjust, (xs - a) / np.where(c > 0, c, 1.0), 0.0) * off + 1.0

    def smooth(y: np.ndarray) -> np.ndarray:
        fit = np.einsum("wps,wps->ps", np.broadcast_to(w, (*j.shape, y.shape[1])), y[j - 1])
        if ok.all():
            return fit
        fit = np.where(ok, fit, y[np.clip(xs[:, 0], 1, n) - 1])
        if ends:  # a line without weight is continued by its neighbour
            fit[0], fit[-1] = np.where(ok[0], fit[0], fit[1]), np.where(ok[-1], fit[-1], fit[-2])
        return fit

    return smooth


def _cycle_subseries(n: int, period: int, span: int, rw: np.ndarray | None) -> Callable[[np.ndarray], np.ndarray]:
    """A smoother of every cycle-subseries, extended by one point at each end (n + 2 * period rows)."""
    parts = []
    for phases in (np.arange(n % period), np.arange(n % period, period)):  # the first ones are one point longer
        if len(phases):
            k = (n - phases[0] + period - 1) // period
            rows = phases + period * np.arange(k + 2)[:, None]
            parts.append((rows, _loess(k, span, None if rw is None else rw[rows[:k]].reshape(k, -1), ends=True)))

    def smooth(y: np.ndarray) -> np.ndarray:
        season = np.empty((n + 2 * period, y.shape[1]))
        for rows, line in parts:
            season[rows] = line(y[rows[:-2]].reshape(len(rows) - 2, -1)).reshape(*rows.shape, -1)
        return season

    return smooth


def _moving_average(x: np.ndarray, length: int) -> np.ndarray:
    c = np.cumsum(np.concatenate([np.zeros((1, x.shape[1])), x]), axis=0)
    return (c[length:] - c[:-length]) / length


def _robustness_weights(y: np.ndarray, fit: np.ndarray) -> np.ndarray:
    r = np.abs(y - fit)
    n = len(r)
    srt = np.sort(r, axis=0)
    cmad = 3.0 * (srt[n // 2] + srt[n - n // 2 - 1])
    cmad = np.where(cmad > 1e-12 * np.abs(y).max(axis=0), cmad, 0.0)  # rounding tells no outliers
    u = r / np.where(cmad > 0, cmad, 1.0)
    return np.where((u <= 0.001) | (cmad <= 0), 1.0, np.where(u <= 0.999, (1.0 - u ** 2) ** 2, 0.0))


def stl(y: np.ndarray, period: int = 12, seasonal: int = 7, trend: int = 23, low_pass: int = 13,
        inner: int = 2, outer: int = 15) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (trend, seasonal, remainder) of ``y``, one series or one in each column (no missing values)."""
    y = np.asarray(y, dtype=float)
    columns = y.reshape(len(y), -1)
    parts = [_decompose(columns[:, i:i + SERIES_AT_ONCE], period, seasonal, trend, low_pass, inner, outer)
             for i in range(0, columns.shape[1], SERIES_AT_ONCE)]
    trend_c, season_c = (np.concatenate(part, axis=1).reshape(y.shape) for part in zip(*parts))
    return trend_c, season_c, y - trend_c - season_c


def _decompose(y: np.ndarray, period: int, seasonal: int, trend: int, low_pass: int, inner: int, outer: int) -> tuple[np.ndarray, np.ndarray]:
    n = len(y)
    trend_c, season_c, rw = np.zeros_like(y), np.zeros_like(y), None
    low_line = _loess(n, low_pass, None)
    for turn in range(outer + 1):
        if turn:
            rw = _robustness_weights(y, trend_c + season_c)
        cycle_line, trend_line = _cycle_subseries(n, period, seasonal, rw), _loess(n, trend, rw)
        for _ in range(inner):
            cycle = cycle_line(y - trend_c)
            low = low_line(_moving_average(_moving_average(_moving_average(cycle, period), period), 3))
            season_c = cycle[period:period + n] - low
            trend_c = trend_line(y - season_c)
    return trend_c, season_c
