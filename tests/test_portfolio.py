"""Falls, loss tails and portfolios on small made-up NAV histories, against answers found by hand or by plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest

from fundcast.kernels.portfolio import least_variance_weights
from fundcast.plans import funds, portfolio

from helpers import assert_same_rows

DAY = dt.date(2024, 1, 1)


def navs(spark, series):
    rows = [(code, DAY + dt.timedelta(i), nav) for code, values in series.items() for i, nav in enumerate(values)]
    return spark.createDataFrame(rows, "scheme_code long, nav_date date, nav double")


def day(i):
    return DAY + dt.timedelta(i)


def test_deepest_fall_takes_the_first_of_equal_troughs(spark):
    history = navs(spark, {
        1: [10.0, 20.0, 20.0, 10.0, 15.0, 10.0, 20.0, 10.0],  # two equal troughs before the recovery, one after it
        2: [1.0, 1.0, 2.0],
        3: [8.0, None, 6.0, 4.0, 5.0],
        4: [5.0],
        5: [None],
    })
    got = {r.scheme_code: tuple(r)[1:] for r in portfolio.deepest_falls(history).collect()}
    assert got == {1: (-0.5, day(2), day(3), day(6)), 2: (0.0, None, None, None), 3: (-0.5, day(0), day(3), None), 4: (0.0, None, None, None)}


def test_loss_tail_is_exact(spark):
    rows = [(code, r / 100) for code, n in ((1, 40), (2, 41), (3, 1)) for r in range(-n // 2, n - n // 2)]
    got = {r.scheme_code: (r.var_95, r.es_95) for r in portfolio.loss_tails(spark.createDataFrame(rows, "scheme_code long, simple_return double")).collect()}
    assert got[1] == (-0.19, pytest.approx(-0.195)) and got[2] == (-0.19, pytest.approx(-0.2)) and got[3] == (-0.01, -0.01)


def plain_risk(history: pd.DataFrame, returns: pd.DataFrame) -> pd.DataFrame:
    rows = []
    tails = {code: sorted(g) for code, g in returns.groupby("scheme_code")["simple_return"]}
    for code, g in history.dropna(subset=["nav"]).sort_values("nav_date").groupby("scheme_code"):
        values, dates = g["nav"].tolist(), g["nav_date"].tolist()
        highs = list(itertools.accumulate(values, max))
        falls = [v / h - 1 for v, h in zip(values, highs)]
        at = falls.index(min(falls))
        row = {"scheme_code": code, "max_drawdown": falls[at], "peak_date": None, "trough_date": None, "recovery_date": None}
        if falls[at] < 0:
            row |= {"trough_date": dates[at], "peak_date": max(d for d, v in zip(dates[:at], values) if v == highs[at]),
                    "recovery_date": next((d for d, v in zip(dates[at + 1:], values[at + 1:]) if v >= highs[at]), None)}
        tail = tails.get(code, [])
        k = math.ceil(len(tail) / 20)
        rows.append(row | {"var_95": tail[k - 1] if k else None, "es_95": sum(tail[:k]) / k if k else None})
    return pd.DataFrame(rows)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_downside_risk_of_all_schemes(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    history = funds.build_nav_history(spark, data_dir)
    expected = plain_risk(history.select("scheme_code", "nav_date", "nav").toPandas(), funds.daily_returns(history).toPandas())
    assert_same_rows(portfolio.fund_downside_risk(spark, data_dir).toPandas(), expected, ["scheme_code"])


def test_least_variance_by_hand():
    # Unrelated assets share by inverse variance.
    assert least_variance_weights(np.diag([1.0, 4.0])) == pytest.approx([0.8, 0.2])
    # An asset that moves more than it diversifies is left out.
    assert least_variance_weights(np.array([[1.0, 1.5], [1.5, 4.0]])) == pytest.approx([1.0, 0.0])
    assert least_variance_weights(np.array([[3.0]])) == pytest.approx([1.0])
    assert least_variance_weights(np.array([[0.0, 0.0], [0.0, 1.0]])) == pytest.approx([1.0, 0.0], abs=1e-6)
    twins = least_variance_weights(np.ones((2, 2)))
    assert twins.sum() == pytest.approx(1) and (twins >= 0).all()


def test_no_other_weights_have_less_variance():
    rng = np.random.default_rng(1)
    for n, days in ((4, 40), (15, 250), (30, 20)):
        c = np.cov(rng.normal(size=(days, n)) @ rng.normal(size=(n, n)), rowvar=False)
        w = least_variance_weights(c)
        slope = c @ w
        assert (w >= 0).all() and w.sum() == pytest.approx(1)
        # No weight can move to an asset with a smaller slope.
        assert w @ c @ w <= slope.min() + 1e-3 * w @ c @ w + 1e-7 * np.trace(c)


def returns_of(spark, year_returns):
    rows = [(code, dt.date(year, 1, 1) + dt.timedelta(i), year, r, math.log1p(r), year)
            for (code, year), values in year_returns.items() for i, r in enumerate(values)]
    return spark.createDataFrame(rows, "scheme_code long, nav_date date, year int, simple_return double, log_return double, period int")


def test_best_schemes_by_type_and_their_weights(spark):
    rng = np.random.default_rng(2)
    daily = {(code, 2023): rng.normal(0.001 + code * 1e-5, 0.01 * (1 + code % 3), 210).tolist() for code in range(1, 13)}
    daily[13, 2023] = [0.01] * 199  # too few
    daily[14, 2023] = [0.01] * 210  # no risk
    returns = returns_of(spark, daily)
    types = spark.createDataFrame([(i, "debt" if i < 4 else "equity") for i in range(1, 15)], "scheme_code long, scheme_type string")
    chosen = portfolio.best_schemes(returns, types).toPandas()
    sharpe = {c: (math.expm1(252 * np.log1p(r).mean()) - 0.06) / (np.std(r, ddof=1) * math.sqrt(252)) for (c, _), r in daily.items() if c < 13}
    best = {1, 2, 3} | set(sorted(range(4, 13), key=lambda c: -sharpe[c])[:5])
    assert set(chosen["scheme_code"]) == best
    assert dict(zip(chosen["scheme_code"], chosen["sharpe"])) == pytest.approx({c: sharpe[c] for c in best})
    weights = portfolio.least_risk_weights(portfolio.shared_dates(returns, portfolio.best_schemes(returns, types))).toPandas()
    codes = sorted(best)
    expected = least_variance_weights(np.cov(np.array([daily[c, 2023] for c in codes])))
    assert dict(zip(weights["scheme_code"], weights["weight"])) == pytest.approx(dict(zip(codes, expected)), abs=1e-9)


def test_backtest_equals_plain_python(spark, small_dir):
    returns = funds.daily_fund_returns(spark, small_dir).withColumnRenamed("year", "period").selectExpr("*", "period AS year").toPandas()
    frame = spark.createDataFrame(returns)
    master = funds.scheme_master(*[spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("scheme_catalog", "broker_funds")])
    chosen = portfolio.best_schemes(frame, portfolio.scheme_types(master)).toPandas()
    rows = []
    for year, picks in chosen.groupby("period"):
        table = returns[returns["period"] == year].pivot(index="nav_date", columns="scheme_code", values="simple_return")[picks["scheme_code"].tolist()]
        complete, later = table.dropna(), returns[returns["period"] == year + 1]
        held = later[later["scheme_code"].isin(table.columns)].pivot(index="nav_date", columns="scheme_code", values="simple_return")
        if len(complete) < 2 or not len(held):
            continue
        held = held.reindex(columns=table.columns).fillna(0.0)
        row = {"year": year + 1, "schemes": len(table.columns), "n_days": len(held)}
        for name, w in (("annual", least_variance_weights(np.atleast_2d(np.cov(complete.to_numpy(), rowvar=False)))),
                        ("equal", np.full(len(table.columns), 1 / len(table.columns)))):
            r = held.to_numpy() @ w
            row |= {f"{name}_return": math.expm1(252 * np.log1p(r).mean()),
                    f"{name}_volatility": np.std(r, ddof=1) * math.sqrt(252) if len(r) > 1 else None}
        rows.append(row)
    assert rows
    assert_same_rows(portfolio.fund_portfolio_backtest(spark, small_dir).toPandas(), pd.DataFrame(rows), ["year"], rel=1e-6)


def test_portfolio_job(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        rows = portfolio.efficient_fund_portfolio(spark, data_dir).toPandas()
        assert len(rows) and (rows["weight"].isna().all() or rows["weight"].sum() == pytest.approx(1))
        assert rows.groupby("scheme_type").size().max() <= 5
