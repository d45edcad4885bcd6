"""ARIMA-family forecast jobs over the test tables: shapes, horizons and interval ordering."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fundcast.operators.arima import coefficient_significance
from fundcast.plans import forecast, macro
from fundcast.runtime import write_table


def test_arimax_intervals_cover_the_horizon(spark, small_dir):
    out = forecast.arimax_forecast_intervals(spark, small_dir)
    regions = macro.future_month_grid(spark, small_dir).select("region_id").distinct().count()
    per_region = out.groupBy("region_id").agg(F.count(F.lit(1)).alias("n"), F.min("step").alias("lo"),
                                              F.max("step").alias("hi")).collect()
    assert len(per_region) == regions
    assert all((r.n, r.lo, r.hi) == (60, 1, 60) for r in per_region)
    bad = out.filter(~((F.col("mean_ci_lower") <= F.col("mean")) & (F.col("mean") <= F.col("mean_ci_upper")))).count()
    assert bad == 0
    widening = out.filter("step > 1").join(
        out.select("region_id", (F.col("step") + 1).alias("step"), F.col("mean_se").alias("prev_se")),
        ["region_id", "step"]).filter("mean_se < prev_se - 1e-12").count()
    assert widening == 0


def test_regressor_forecasts_are_one_wide_row_per_month(spark, small_dir):
    wide = forecast.forecast_regressors(spark, small_dir)
    assert wide.columns == ["region_id", "step", "period_date", "food", "brent", "fx", "rate"]
    assert wide.groupBy("region_id", "step").count().filter("count > 1").count() == 0
    last_rate = macro.naive_forecast(spark, small_dir)
    assert last_rate.count() > 0


def test_coefficient_significance(spark):
    fits = spark.createDataFrame(
        [(1, "food", -3.919928, 2.0, "ok"), (1, "fx", 0.0, 1.0, "ok"), (1, "rate", 5.0, 0.0, "ok"), (1, "ar1", 0.5, None, "ok"),
         (2, "food", None, None, "too_short")], "region_id long, term string, estimate double, std_err double, status string")
    rows = {r.term: r for r in coefficient_significance(fits, ["region_id"]).collect()}
    assert set(rows) == {"food", "fx", "rate", "ar1"}
    assert abs(rows["food"].z + 1.959964) < 1e-9 and abs(rows["food"].p_value - 0.05) < 1e-6
    assert abs(rows["food"].ci_lower + 7.839856) < 1e-9 and abs(rows["food"].ci_upper) < 1e-9
    assert rows["fx"].p_value == 1.0
    assert all(rows[t][c] is None for t in ("rate", "ar1") for c in ("z", "p_value", "ci_lower", "ci_upper"))


def test_backtest_starts_with_the_holdout_forecast(spark, small_dir, monkeypatch):
    written = {}
    monkeypatch.setattr(forecast, "write_table", lambda df, path: written.setdefault(path.rsplit("/", 1)[1], write_table(df, path)))
    errors = forecast.arimax_backtest(spark, small_dir).toPandas()
    singles = written["forecasts"].toPandas()
    first = singles[singles["origin"] == singles.groupby("region_id")["origin"].transform("min")]
    holdout = forecast.arimax_holdout_forecast(spark, small_dir).toPandas()
    assert len(first) == len(holdout) > 0
    both = first.merge(holdout, on=["region_id", "period_date", "step"], suffixes=("", "_known"))
    assert len(both) == len(holdout) and both["forecast"].to_numpy() == pytest.approx(both["forecast_known"].to_numpy())
    # A region with m test months has m forecasts of one step, m - 1 of two, and so on.
    months = holdout.groupby("region_id").size()
    assert all(r.n == months[r.region_id] - r.step + 1 for r in errors.itertuples())
    one = singles[(singles["region_id"] == holdout["region_id"][0]) & (singles["step"] == 1)]
    got = errors[(errors["region_id"] == holdout["region_id"][0]) & (errors["step"] == 1)].iloc[0]
    assert got["naive_mae"] == pytest.approx((one["actual"] - one["naive"]).abs().mean())
    assert got["arimax_rmse"] == pytest.approx(((one["actual"] - one["forecast"]) ** 2).mean() ** 0.5)


def test_study_has_a_dated_row_for_every_month(spark, tiny_dir):
    rows = forecast.forecast_study(spark, tiny_dir).toPandas()
    grid = macro.future_month_grid(spark, tiny_dir).toPandas()
    assert sorted(zip(rows["region_id"], rows["step"], rows["period_date"])) == sorted(zip(grid["region_id"], grid["step"], grid["period_date"]))
    screened = macro.pearson_screen(spark, tiny_dir).toPandas()
    for region, related in zip(rows["region_id"], rows["related_regressors"]):
        bands = screened[(screened["region_id"] == region) & screened["band"].notna() & (screened["band"] != "negligible")]
        assert sorted(bands["regressor"]) == list(related)
