"""Diagnostics of short series whose results are known."""

from __future__ import annotations

import datetime as dt

import pytest

from fundcast.operators import diagnostics


def test_autocorrelation_of_a_rising_series(spark):
    rows = [("rising", dt.date(2024, m, 1), float(m)) for m in range(1, 6)] + [("flat", dt.date(2024, m, 1), 0.1) for m in range(1, 6)]
    got = diagnostics.acf_table(spark.createDataFrame(rows, "series string, period_date date, value double"), ["series"]).collect()
    rising = {r.lag: r.acf for r in got if r.series == "rising"}
    assert [rising[k] for k in range(3)] == pytest.approx([1.0, 0.4, -0.1])
    assert max(rising) == 4
    assert all(r.acf is None for r in got if r.series == "flat")


def _series(spark):
    return spark.createDataFrame([(1, dt.date(2024, 1, 1), 1.0)], "series long, period_date date, value double")


def _steps(df):
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


@pytest.mark.parametrize("test", [diagnostics.adf_test, diagnostics.kpss_test, diagnostics.canova_hansen_test])
def test_series_are_tested_in_batches(spark, test):
    assert not any("FlatMapGroups" in step for step in _steps(test(_series(spark), ["series"])))


def test_lags_become_rows_after_they_are_summed(spark):
    steps = _steps(diagnostics.acf_table(_series(spark), ["series"]))
    kinds = [step.split("+- ")[-1].split()[0] for step in steps]
    assert kinds.index("Generate") < kinds.index("Aggregate")


def test_lagged_products_do_not_widen_the_panel(spark):
    assert not any("Window" in step for step in _steps(diagnostics.acf_table(_series(spark), ["series"])))
