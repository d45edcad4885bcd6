"""Fund returns and annual metrics on hand-built NAV histories."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from fundcast.plans import funds
from fundcast.plans.funds import HISTORY_COLUMNS

D = dt.date


def _history(spark, rows):
    full = [(code, day, nav, 1, *([None] * (len(HISTORY_COLUMNS) - 4))) for code, day, nav in rows]
    schema = ("scheme_code bigint, nav_date date, nav double, fetch_id bigint, "
              + ", ".join(f"{c} string" for c in HISTORY_COLUMNS[4:]))
    return spark.createDataFrame(full, schema)


def _master(spark, codes):
    cols = funds.MASTER_COLUMNS
    return spark.createDataFrame([(c, *([f"s{c}"] * (len(cols) - 1))) for c in codes],
                                 ", ".join(["scheme_code bigint"] + [f"{c} string" for c in cols[1:]]))


def test_annual_metrics_known_answer(spark):
    rows = [(1, D(2020, 12, 30), 100.0), (1, D(2020, 12, 31), 101.0), (1, D(2021, 1, 4), 100.5),
            (1, D(2021, 1, 5), 102.0), (1, D(2021, 1, 6), 101.5)]
    out = funds.annual_metrics(funds.daily_returns(_history(spark, rows)), _master(spark, [1])).toPandas()
    by_year = out.set_index("year")
    assert by_year.loc[2020, "n_returns"] == 1
    assert math.isclose(by_year.loc[2020, "annual_return"], 11.274002, rel_tol=1e-6)
    assert pd.isna(by_year.loc[2020, "annual_volatility"])
    assert math.isclose(by_year.loc[2021, "annual_return"], 0.514092, rel_tol=1e-6)
    assert math.isclose(by_year.loc[2021, "annual_volatility"], 0.181943, rel_tol=1e-5)
    assert by_year.loc[2021, "tradingsymbol"] == "s1"


def test_returns_break_at_null_nav_and_ignore_row_order(spark):
    rows = [(7, D(2022, 1, 5), 12.0), (7, D(2022, 1, 3), 10.0), (7, D(2022, 1, 4), None), (7, D(2022, 1, 6), 11.0),
            (8, D(2022, 1, 3), 5.0)]
    out = funds.daily_returns(_history(spark, rows)).orderBy("scheme_code", "nav_date").toPandas()
    assert list(out["nav_date"]) == [D(2022, 1, 6)]
    assert math.isclose(out["simple_return"][0], 11.0 / 12.0 - 1)
    assert math.isclose(out["log_return"][0], math.log(11.0 / 12.0))


def test_annual_metrics_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for code in (11, 12):
        nav = 50.0
        for day in pd.bdate_range("2019-11-01", "2021-02-15"):
            nav *= 1 + rng.normal(0.0003, 0.01)
            rows.append((code, day.date(), float(nav)))
    out = funds.annual_metrics(funds.daily_returns(_history(spark, rows)), _master(spark, [11, 12])).toPandas()
    pdf = pd.DataFrame(rows, columns=["code", "day", "nav"]).sort_values(["code", "day"])
    pdf["r"] = pdf.groupby("code")["nav"].pct_change()
    pdf = pdf.dropna(subset=["r"])
    pdf["year"] = [d.year for d in pdf["day"]]
    for (code, year), g in pdf.groupby(["code", "year"]):
        got = out[(out.scheme_code == code) & (out.year == year)].iloc[0]
        assert got.n_returns == len(g)
        assert got.annual_return == pytest.approx(math.exp(252 * np.log1p(g.r).mean()) - 1, rel=1e-9)
        assert got.annual_volatility == pytest.approx(g.r.std(ddof=1) * math.sqrt(252), rel=1e-9)
    assert len(out) == pdf.groupby(["code", "year"]).ngroups


def test_flagship_runs_on_tables(spark, tiny_dir):
    out = funds.annual_fund_metrics(spark, tiny_dir)
    assert out.columns == ["scheme_code", "year", "n_returns", "annual_return", "annual_volatility",
                           "tradingsymbol", "amc", "name", "scheme_name"]
    pdf = out.toPandas()
    assert not pdf.duplicated(["scheme_code", "year"]).any()
    assert (pdf["n_returns"] >= 1).all()


def test_latest_navs_are_picked_without_sorting(spark, tiny_dir):
    plan = funds.nav_history_lazy(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    picks = [line for line in plan.splitlines() if "max_by(" in line]
    assert picks and all(" HashAggregate" in line for line in picks)


def test_rolling_moments_of_any_window(spark):
    rng = np.random.default_rng(6)
    values = np.concatenate((rng.normal(0, 0.01, 40), [1e7, -0.999], rng.normal(0, 0.01, 60)))
    rows = [(k, dt.date(2020, 1, 1) + dt.timedelta(i), float(v), float(np.log1p(v))) for k, v_of in ((1, values), (2, values[:6]), (3, values[:7]))
            for i, v in enumerate(v_of)]
    table = spark.createDataFrame(rows, "scheme_code long, nav_date date, simple_return double, log_return double")
    found = funds.rolling_volatility(table, 7).orderBy("scheme_code", "nav_date").toPandas()
    for k, g in found.groupby("scheme_code"):
        v = pd.Series(values[:len(g)])
        expected = [v[i - 6:i + 1].std() * 7 ** 0.5 if i >= 6 else np.nan for i in range(len(v))]
        assert g["vol_252"].to_numpy(float) == pytest.approx(expected, rel=1e-9, nan_ok=True)
        expected = [np.expm1(np.log1p(v[i - 6:i + 1]).sum()) if i >= 6 else np.nan for i in range(len(v))]
        assert g["ret_252"].to_numpy(float) == pytest.approx(expected, rel=1e-9, nan_ok=True)


def test_partitions_grow_with_the_fetched_histories(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(funds, "FETCHES_PER_TASK", 1)
    fetches = spark.read.parquet(f"{tiny_dir}/nav_fetches.parquet").count()
    assert funds.history_by_scheme(spark, tiny_dir).rdd.getNumPartitions() == max(8, fetches + 1)
