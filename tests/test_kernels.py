"""Per-series numeric kernels on series with known behaviour."""

from __future__ import annotations

import numpy as np
import pytest

from fundcast.kernels import arima as A
from fundcast.kernels import unitroot as U
from fundcast.kernels.stl import stl


def _seasonal_series(n=150, seed=0):
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    return 0.02 * t + 2.0 * np.sin(2 * np.pi * t / 12) + rng.normal(0, 0.3, n)


def test_stl_components_add_up_and_find_the_season():
    y = _seasonal_series()
    trend, seasonal, remainder = stl(y)
    assert np.allclose(trend + seasonal + remainder, y, atol=1e-10)
    season = 2.0 * np.sin(2 * np.pi * np.arange(len(y)) / 12)
    assert np.corrcoef(seasonal, season)[0, 1] > 0.95
    assert np.std(remainder) < 0.5


def test_stl_downweights_an_outlier():
    y = _seasonal_series(seed=1)
    y[70] += 25.0
    trend, seasonal, remainder = stl(y)
    assert abs(remainder[70]) > 20.0
    assert abs(trend[70] - (0.02 * 70)) < 1.0


def test_stl_of_many_series_at_once():
    table = np.stack([_seasonal_series(seed=i) for i in range(40)], axis=1)
    together = stl(table)
    for i in (0, 39):
        assert all(np.allclose(part[:, i], alone, atol=1e-10) for part, alone in zip(together, stl(table[:, i])))


def test_stl_of_two_years_does_not_hang_on_rounding():
    y = _seasonal_series(24)  # two values a season, so the lines fit them exactly
    assert all(np.allclose(a, b, atol=1e-9) for a, b in zip(stl(y), stl(y * (1 + 1e-15 * np.arange(24)))))


def test_adf_separates_random_walk_from_noise():
    rng = np.random.default_rng(2)
    noise = rng.normal(size=200)
    walk = np.cumsum(rng.normal(size=200))
    assert U.adf(noise)["p_value"] < 0.01
    assert U.adf(walk)["p_value"] > 0.1
    assert U.adf(np.ones(50))["statistic"] is None


def test_kpss_separates_noise_from_trend():
    rng = np.random.default_rng(3)
    noise = rng.normal(size=200)
    trending = np.arange(200) * 0.1 + rng.normal(size=200)
    assert U.kpss(noise)["p_value"] >= 0.05
    assert U.kpss(trending)["p_value"] <= 0.01


def test_regression_with_ar1_errors_recovers_coefficients():
    rng = np.random.default_rng(4)
    n = 300
    x = rng.normal(size=(n, 1))
    u = np.zeros(n)
    for t in range(1, n):
        u[t] = 0.6 * u[t - 1] + rng.normal(0, 0.5)
    y = 1.5 + 3.0 * x[:, 0] + u
    X = np.column_stack([np.ones(n), x])
    fit = A.fit_ar1_errors(y, X, trend=False)
    assert fit["beta"][1] == pytest.approx(3.0, abs=0.1)
    assert fit["phi"] == pytest.approx(0.6, abs=0.1)


@pytest.mark.parametrize("trend", [False, True])
def test_squares_left_for_many_phi_match_least_squares_for_each(trend, monkeypatch):
    rng = np.random.default_rng(3)
    X, t = np.cumsum(rng.normal(size=(60, 3)), axis=0) + 50.0, np.arange(1.0, 61.0)
    X[:, 2] = 7.0  # vanishes where phi is 1
    y, phis = X @ [0.5, 0.1, 0.2] + np.cumsum(rng.normal(size=60)), np.array([-3.0, 0.0, 0.9, 1.0, 1.1])
    each = [A._profile(phi, y, X, t, trend)[0] for phi in phis]
    assert A._squares_left(y, X, t, trend)(phis) == pytest.approx(each, rel=1e-9)
    solved, profile = [], A._profile
    monkeypatch.setattr(A, "_profile", lambda *a: solved.append(a[0]) or profile(*a))
    A.fit_ar1_errors(y, X, trend)
    assert len(solved) < 80  # and not one for each of the 401 values of the grid


def test_auto_arima_on_ar1_reverts_to_the_mean():
    rng = np.random.default_rng(5)
    x = np.zeros(400)
    for t in range(1, 400):
        x[t] = 5.0 + 0.7 * (x[t - 1] - 5.0) + rng.normal(0, 0.3)
    model = A.auto_arima(x[50:])
    assert model["d"] == 0 and len(model["ar"]) + len(model["ma"]) >= 1
    far = A.arima_forecast(model, 60)
    assert far.shape == (60,)
    assert far[-1] == pytest.approx(5.0, abs=0.3)


def test_moving_average_errors_and_their_slopes():
    w, ar, ma = np.random.default_rng(8).normal(size=90), np.array([0.4, -0.2]), np.array([0.5, 0.3, -0.1])
    e = np.zeros(90)
    for t in range(2, 90):
        e[t] = w[t] - 0.7 - ar @ w[t - 2:t][::-1] - sum(m * e[t - j] for j, m in enumerate(ma, 1) if t - j >= 2)
    found, slopes = A._css_residuals(w, 0.7, ar, ma, slopes=True)
    assert found == pytest.approx(e[2:])
    theta = np.concatenate(([0.7], ar, ma))
    for i in range(6):
        more = theta.copy()
        more[i] += 1e-6
        assert slopes[:, i] == pytest.approx((A._css_residuals(w, more[0], more[1:3], more[3:]) - found) / 1e-6, abs=1e-4)
