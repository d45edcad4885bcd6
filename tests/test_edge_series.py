"""One odd series must not end a job or change its neighbours; each body is parsed once."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from fundcast.kernels.arima import fit_ar1_errors
from fundcast.operators.decompose import seasonal_strength, stl_decompose
from fundcast.operators.diagnostics import acf_table, ljung_box, pearson_screen
from fundcast.plans import funds
from fundcast.plans.macro import naive_errors


def test_perfect_correlation_has_p_value_zero(spark):
    rows = [(1, float(i), 2.0 * i) for i in range(9)] + [(2, float(i), float(i * i % 7)) for i in range(9)]
    out = {r.region_id: r for r in pearson_screen(spark.createDataFrame(rows, "region_id long, y double, x double"),
                                                  ["region_id"], "y", ["x"]).collect()}
    assert out[1].r == pytest.approx(1.0) and out[1].p_value == pytest.approx(0.0, abs=1e-12)
    assert out[2].r == pytest.approx(np.corrcoef(range(9), [i * i % 7 for i in range(9)])[0, 1])


def test_constant_series_has_no_autocorrelation(spark):
    day = dt.date(2020, 1, 1)
    rows = [(1, day + dt.timedelta(i), 0.1) for i in range(150)] + [(2, day + dt.timedelta(i), float(v)) for i, v in enumerate([1, 2, 3, 4, 5])]
    out = acf_table(spark.createDataFrame(rows, "k long, period_date date, value double"), ["k"], nlags=2).collect()
    assert all(r.acf is None for r in out if r.k == 1)
    assert [r.acf for r in sorted((r for r in out if r.k == 2), key=lambda r: r.lag)] == pytest.approx([1.0, 0.4, -0.1])


def test_regions_without_training_rows_keep_their_count(spark):
    rows = [(1, dt.date(2020, 1, 1), 2.0, "train"), (1, dt.date(2020, 2, 1), 5.0, "test"), (2, dt.date(2020, 2, 1), 5.0, "test")]
    table = spark.createDataFrame(rows, "region_id long, period_date date, y double, split string")
    assert sorted(tuple(r) for r in naive_errors(table).collect()) == [(1, 1, 3.0, 3.0), (2, 1, None, None)]


def test_explosive_errors_are_fitted_beyond_the_first_grid():
    x = np.random.default_rng(1).normal(size=(12, 1))
    errors = 3.5 ** np.arange(12)
    assert fit_ar1_errors(2.0 * x[:, 0] + errors, x, trend=False)["phi"] == pytest.approx(3.5, rel=1e-3)


@pytest.mark.parametrize("job", [funds.flatten_nav_fetches, funds.daily_fund_returns])
def test_bodies_are_parsed_once(spark, tiny_dir, job, monkeypatch):
    monkeypatch.setattr(funds, "write_table", lambda df, *_: df)
    plan = job(spark, tiny_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_constant_series_have_neither_season_nor_noise(spark):
    months = [dt.date(2015 + i // 12, i % 12 + 1, 1) for i in range(60)]
    rows = [(k, m, v) for k, value in ((1, lambda i: 0.1), (2, lambda i: 3.7 * 10**6), (3, lambda i: float(i % 12))) for i, m in enumerate(months)
            for v in [value(i)]]
    parts = stl_decompose(spark.createDataFrame(rows, "k long, period_date date, value double"), ["k"])
    strength = {r.k: r.strength for r in seasonal_strength(parts, ["k"]).collect()}
    assert strength[1] is None and strength[2] is None and strength[3] == pytest.approx(1.0)
    noise = ljung_box(acf_table(parts, ["k"], value="remainder", nlags=3), ["k"], 3).collect()
    assert len([r for r in noise if r.k < 3]) == 6 and all(r.q is None and r.p_value is None for r in noise if r.k < 3)
