"""One-day value at risk of a return series by three models, and a test of their breaches (numpy and pandas only)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

HISTORY = 250
LEVEL = 0.05
QUANTILE = 1.645
DECAY = 0.94


def loss_forecasts(returns: np.ndarray) -> dict[str, np.ndarray]:
    """Per model: the return that each day after the first ``HISTORY`` should fall below on 5% of days, from earlier days alone."""
    before = np.lib.stride_tricks.sliding_window_view(returns, HISTORY)[:-1]
    rank = math.ceil(LEVEL * HISTORY) - 1
    variance = pd.Series(returns**2).ewm(alpha=1 - DECAY, adjust=False).mean().to_numpy()
    return {
        "historical": np.partition(before, rank, axis=1)[:, rank],
        "normal": before.mean(axis=1) - QUANTILE * before.std(axis=1, ddof=1),
        "ewma": -QUANTILE * np.sqrt(variance[HISTORY - 1:-1]),
    }


def coverage_p_value(days: int, breaches: int) -> float:
    """Likelihood-ratio test (Kupiec) that breaches come on 5% of days."""
    def log_likelihood(p: float) -> float:
        return (breaches * math.log(p) if breaches else 0.0) + ((days - breaches) * math.log1p(-p) if breaches < days else 0.0)
    return math.erfc(math.sqrt(max(log_likelihood(breaches / days) - log_likelihood(LEVEL), 0.0)))


def breach_report(returns: np.ndarray) -> pd.DataFrame:
    """One row per model; none when the series is too short for a forecast."""
    rows = []
    if len(returns) > HISTORY:
        actual = returns[HISTORY:]
        for model, forecast in loss_forecasts(returns).items():
            below = actual[actual < forecast]
            rows.append((model, len(actual), len(below), below.mean() if len(below) else np.nan, coverage_p_value(len(actual), len(below))))
    return pd.DataFrame(rows, columns=["model", "n_days", "breaches", "mean_breach", "p_value"])
