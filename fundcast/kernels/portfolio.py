"""Portfolio weights of least risk (numpy only)."""

from __future__ import annotations

import numpy as np


def least_variance_weights(covariance: np.ndarray) -> np.ndarray:
    """Non-negative weights, summing to 1, for which the portfolio's variance is least.

    Up to a factor they minimise ``w'Cw / 2 - sum(w)`` over ``w >= 0``, which an
    active set solves exactly: assets enter while they lower that value, and
    leave when their weight would turn negative.  A trace of variance of its own
    is added to each asset, so that equal or riskless assets have one solution.
    """
    n = len(covariance)
    scale = np.trace(covariance) / n or 1.0
    c = covariance / scale + 1e-9 * np.eye(n)
    held, w = np.zeros(n, bool), np.zeros(n)
    for _ in range(10 * n):
        gain = np.where(held, -np.inf, 1 - c @ w)
        if gain.max() <= 1e-9:
            break
        held[gain.argmax()] = True
        while True:
            aim = np.zeros(n)
            aim[held] = np.linalg.solve(c[np.ix_(held, held)], np.ones(held.sum()))
            below = held & (aim <= 0)
            if not below.any():
                w = aim
                break
            w = w + (w[below] / (w[below] - aim[below])).min() * (aim - w)
            held &= ~(below & (w <= 1e-12))
            w[~held] = 0.0
    return w / w.sum()
