"""Macro panel jobs: cleaning, calendar, interpolation, and runs over the odd-rows tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from fundcast.operators import decompose as Dc
from fundcast.operators import periods as Pr
from fundcast.plans import macro
from fundcast.sources import macro as panels
from fundcast.sources.macro import SERIES_KEYS, clean_panel

D = dt.date


def _raw(spark, rows):
    schema = ("region_id bigint, series_key string, period string, value double, unit string, "
              "source_file string, loaded_at timestamp")
    return spark.createDataFrame(rows, schema)


def test_clean_panel_latest_load_wins_and_formats_agree(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [(1, "X", "2020-01-01", 1.0, "u", "a", t1), (1, "X", "1/1/2020", 2.0, "u", "b", t2),
            (1, "X", "2020-02-01", float("nan"), "u", "a", t1), (1, "X", "2020-02-01", float("nan"), "u", "a", t1),
            (1, "X", "not a date", 9.0, "u", "a", t1)]
    out = {r.period_date: r.value for r in clean_panel(_raw(spark, rows)).collect()}
    assert out == {D(2020, 1, 1): 2.0, D(2020, 2, 1): None}


def test_calendar_and_interpolation_in_days(spark):
    rows = [(1, "X", D(2020, 1, 1), None), (1, "X", D(2020, 2, 1), 0.0), (1, "X", D(2020, 4, 1), 60.0),
            (1, "X", D(2020, 3, 15), 99.0)]
    panel = spark.createDataFrame(rows, "region_id bigint, series_key string, period_date date, value double")
    regular = Pr.regularize_monthly(panel, SERIES_KEYS)
    got = {r.period_date: (r.value, r.imputed) for r in Pr.interpolate_time(regular, SERIES_KEYS).collect()}
    assert set(got) == {D(2020, 1, 1), D(2020, 2, 1), D(2020, 3, 1), D(2020, 4, 1)}
    assert got[D(2020, 1, 1)] == (None, False)
    value, imputed = got[D(2020, 3, 1)]
    assert imputed and math.isclose(value, 60.0 * 29 / 60)


ODD_JOBS = ["load_macro_panel", "stl_impute", "adf_test", "kpss_test", "canova_hansen_test", "acf_table",
            "ljung_box_test", "stationarity_verdict", "pearson_screen", "rolling_window_features",
            "align_macro_panel", "forecast_errors", "seasonal_strength", "classical_decompose"]


@pytest.mark.parametrize("name", ODD_JOBS)
def test_macro_jobs_run_on_odd_rows(spark, odd_dir, name):
    out = getattr(macro, name)(spark, odd_dir)
    out.write.format("noop").mode("overwrite").save()


def test_stl_impute_keeps_observed_values(spark, small_dir):
    filled = macro.filled(spark, small_dir)
    imputed = macro.imputed(spark, small_dir)
    keys = [*SERIES_KEYS, "period_date"]
    joined = filled.alias("f").join(imputed.alias("i"), keys)
    bad = joined.filter("NOT f.imputed AND NOT (f.value <=> i.value)").count()
    assert bad == 0
    assert imputed.count() == filled.count()


def test_panel_is_spread_before_rows_are_compared(spark):
    panel = clean_panel(_raw(spark, [(r, "X", "2020-01-01", 1.0, "u", "a", dt.datetime(2024, 1, 1)) for r in range(50)]))
    plan = panel._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("RepartitionByExpression")
    assert panel.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_partitions_grow_with_the_panel(spark, monkeypatch):
    monkeypatch.setattr(panels, "ROWS_PER_TASK", 5)
    raw = _raw(spark, [(r, "X", "2020-01-01", 1.0, "u", "a", dt.datetime(2024, 1, 1)) for r in range(60)])
    assert clean_panel(raw).rdd.getNumPartitions() == 13


def test_gaps_are_filled_in_one_pass(spark):
    rows = [(1, "X", D(2020, m, 1), v) for m, v in ((1, None), (2, 1.0), (3, None), (4, 3.0), (5, None))] + [(2, "X", D(2020, 1, 1), None)]
    filled = Pr.interpolate_time(spark.createDataFrame(rows, "region_id long, series_key string, period_date date, value double"), SERIES_KEYS)
    imputed = Dc.stl_impute(filled, SERIES_KEYS)
    plan = imputed._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedfollowing" not in plan and "Union" not in plan
    got = {(r.region_id, r.period_date.month): (r.value, r.imputed) for r in imputed.collect()}
    assert got.pop((1, 3)) == (pytest.approx(1 + 2 * 29 / 60), True)
    assert got == {(1, 1): (None, False), (1, 2): (1.0, False), (1, 4): (3.0, False), (1, 5): (3.0, True), (2, 1): (None, False)}


def test_calendar_needs_no_join(spark):
    rows = [(1, "X", D(2020, m, 1), float(m)) for m in (1, 2, 5)] + [(1, "X", D(2020, 3, 15), 9.0)]
    table = Pr.regularize_monthly(spark.createDataFrame(rows, "region_id long, series_key string, period_date date, value double"), SERIES_KEYS)
    assert "Join" not in table._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.period_date.month, r.value) for r in table.collect() if r.value) == [(1, 1.0), (2, 2.0), (5, 5.0)]
    assert [r.period_date.month for r in table.orderBy("period_date").collect()] == [1, 2, 3, 4, 5]
