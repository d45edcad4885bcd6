"""Holding returns, factor exposures and loss forecasts on made-up series, against answers found by hand or by plain Python."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import numpy as np
import pandas as pd
import pytest

from fundcast.plans import funds, market, risk

from helpers import assert_same_rows


def test_holding_returns_by_hand(spark):
    rows = [(1, "2019-02-28", 10.0), (1, "2020-02-28", 8.0), (1, "2020-02-29", 16.0), (1, "2021-02-28", 12.0), (1, "2021-03-01", None),
            (2, "2020-01-01", 5.0)]
    history = spark.createDataFrame(rows, "scheme_code long, nav_date string, nav double").selectExpr(
        "scheme_code", "CAST(nav_date AS DATE) AS nav_date", "nav")
    got = [tuple(r) for r in risk.holding_returns(history).collect()]
    # Sold at 8 on 28 February 2020; both purchases of 2020 are sold at 12 on 28 February 2021.
    assert got == [(1, 1, 3, -0.25, pytest.approx(-0.2), 0.5, pytest.approx(2 / 3), dt.date(2020, 2, 29))]


def factors_and_returns(spark, schemes):
    rng = np.random.default_rng(3)
    days = [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(80)]
    x = rng.normal(0, 0.01, (80, 4))
    factors = spark.createDataFrame([(d, *map(float, r)) for d, r in zip(days, x)], "trade_date date, " + ", ".join(f"{f} double" for f in risk.FACTORS))
    rows = [(code, d, float(r)) for code, make in schemes.items() for d, r in zip(days, make(x, rng))]
    return x, factors, spark.createDataFrame(rows, "scheme_code long, nav_date date, log_return double"), rows


def test_factor_exposure_equals_least_squares(spark):
    x, factors, returns, rows = factors_and_returns(spark, {
        1: lambda x, rng: 0.001 + x @ [0.5, 0.2, -0.1, 0.0] + rng.normal(0, 0.004, 80),
        2: lambda x, rng: x[:, 1],          # one factor itself
        3: lambda x, rng: np.full(80, 0.25),  # constant
        4: lambda x, rng: x[:29, 0],        # too short
        5: lambda x, rng: x[:30, 0] + rng.normal(0, 0.004, 30),
    })
    got = {r.scheme_code: r for r in risk.factor_exposure(returns, factors).collect()}
    assert set(got) == {1, 2, 3, 5}
    for code in (1, 5):
        y = np.array([r for c, _, r in rows if c == code])
        table = np.column_stack([np.ones(len(y)), x[:len(y)]])
        fit = np.linalg.lstsq(table, y, rcond=None)[0]
        left = ((y - table @ fit) ** 2).sum()
        expected = [len(y), *fit, 1 - left / ((y - y.mean()) ** 2).sum(), math.sqrt(252 * left / (len(y) - 5))]
        assert list(got[code])[1:] == pytest.approx(expected, rel=1e-9, abs=1e-12)
    assert list(got[2])[2:] == pytest.approx([0, 0, 1, 0, 0, 1, 0], abs=1e-6)
    assert got[3].systematic_share is None and list(got[3])[2:7] == pytest.approx([0.25, 0, 0, 0, 0]) and got[3].specific_volatility == 0
    twins = risk.factor_exposure(returns, factors.withColumn("gold", factors["crude"] * 2))
    assert all(r.n_days and r[2:] == (None,) * 7 for r in twins.collect())


def plain_backtest(closes: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for series, g in closes[(closes["close"] > 0) & np.isfinite(closes["close"])].sort_values("trade_date").groupby("series"):
        close = g["close"].tolist()
        returns = [b / a - 1 for a, b in zip(close, close[1:])]
        hits, variance = {"historical": [], "normal": [], "ewma": []}, None
        for i, r in enumerate(returns):
            if i >= 250:
                past = returns[i - 250:i]
                forecasts = {"historical": sorted(past)[12], "normal": statistics.fmean(past) - 1.645 * np.std(past, ddof=1),
                             "ewma": -1.645 * math.sqrt(variance)}
                for model, f in forecasts.items():
                    hits[model].append(r if r < f else None)
            variance = r * r if variance is None else 0.94 * variance + 0.06 * r * r
        for model, days in hits.items():
            if days:
                n, below = len(days), [r for r in days if r is not None]
                b = len(below)
                like = lambda p: (b * math.log(p) if b else 0) + ((n - b) * math.log(1 - p) if b < n else 0)
                rows.append((series, model, n, b, statistics.fmean(below) if b else None,
                             math.erfc(math.sqrt(max(like(b / n) - like(0.05), 0)))))
    return pd.DataFrame(rows, columns=["series", "model", "n_days", "breaches", "mean_breach", "p_value"])


def test_loss_forecasts_equal_plain_python(spark):
    rng = np.random.default_rng(4)
    series = {"noisy": 100 * np.exp(np.cumsum(rng.normal(0, 0.02, 700))), "rising": 1.01 ** np.arange(400), "short": np.arange(1, 252.0),
              "just": np.arange(1, 253.0), "flat": np.full(300, 7.0)}
    rows = [(s, dt.date(2020, 1, 1) + dt.timedelta(i), float(v)) for s, values in series.items() for i, v in enumerate(values)]
    rows += [("noisy", dt.date(2019, 1, i + 1), v) for i, v in enumerate([None, 0.0, -1.0, float("nan"), float("inf")])]
    got = risk.loss_forecast_breaches(spark.createDataFrame(rows, "series string, trade_date date, close double"))
    expected = plain_backtest(pd.DataFrame(rows, columns=["series", "trade_date", "close"]))
    assert set(expected["series"]) == {"noisy", "rising", "just", "flat"}
    assert_same_rows(got.toPandas(), expected, ["series", "model"])


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_jobs_cover_every_series(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    closes = pd.concat([
        market.stitch_daily_closes(spark, data_dir).selectExpr("CAST(instrument_token AS STRING) AS series", "trade_date", "close").toPandas(),
        market.unpivot_commodity_prices(spark, data_dir).selectExpr("ticker AS series", "trade_date", "close").toPandas()])
    assert_same_rows(risk.value_at_risk_backtest(spark, data_dir).toPandas(), plain_backtest(closes), ["series", "model"])
    exposure = risk.fund_factor_risk(spark, data_dir).toPandas()
    returns = funds.daily_fund_returns(spark, data_dir).toPandas()
    assert exposure["scheme_code"].is_unique and set(exposure["scheme_code"]) <= set(returns["scheme_code"])
    assert exposure["systematic_share"].dropna().between(-1e-9, 1).all() and (exposure["n_days"] >= 30).all()
