"""Model features, splits and correlation labels with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from fundcast.operators.diagnostics import correlation_band
from fundcast.operators.features import REGRESSOR_COLUMNS, forecast_features, fraction_split


@pytest.fixture(scope="module")
def months(spark):
    """140 complete made-up months of one region, whose target counts up from 1."""
    rng = np.random.default_rng(4)
    rows = [(1, dt.date(2014 + i // 12, i % 12 + 1, 1), float(i + 1), *rng.normal(5, 1, 4).tolist()) for i in range(140)]
    return spark.createDataFrame(rows, "region_id long, period_date date, y double, " + ", ".join(f"{c} double" for c in REGRESSOR_COLUMNS))


def test_causal_features_do_not_see_the_target(months):
    causal = forecast_features(months, ["region_id"]).orderBy("period_date").toPandas()
    same_row = forecast_features(months, ["region_id"], mode="contemporaneous").orderBy("period_date").toPandas()
    assert (len(causal), len(same_row)) == (128, 129)
    for rows, last in ((causal, causal["y"] - 1), (same_row, same_row["y"])):
        assert rows["y_roll3"].tolist() == pytest.approx((last - 1).tolist())
        assert rows["y_expmean"].tolist() == pytest.approx(((last + 1) / 2).tolist())
        assert rows["y_pct"].tolist() == pytest.approx((1 / (last - 1)).tolist())
        assert rows["y_std3"].tolist() == pytest.approx([1.0] * len(rows)) and (rows["y_lag2"] == rows["y"] - 2).all()


def test_nine_tenths_train_with_halves_to_even(spark):
    rows = [(n, dt.date(2024, 1, 1) + dt.timedelta(i)) for n in (5, 15, 25, 128) for i in range(n)]
    split = fraction_split(spark.createDataFrame(rows, "k long, t date"), ["k"], "t").where("split = 'train'").groupBy("k").count()
    assert dict(map(tuple, split.collect())) == {5: 4, 15: 14, 25: 22, 128: 115}


def test_correlation_labels(spark):
    cases = {(0.7, 0.01): "strong_positive", (0.69, 0.01): "medium_weak_positive", (0.1, 0.01): "medium_weak_positive", (0.09, 0.01): "negligible",
             (-0.09, 0.01): "negligible", (-0.1, 0.01): "medium_weak_negative", (-0.7, 0.01): "strong_negative", (0.9, 0.05): None, (None, None): None}
    table = spark.createDataFrame(list(cases), "r double, p double")
    assert {(x.r, x.p): x.band for x in table.select("r", "p", correlation_band(table["r"], table["p"]).alias("band")).collect()} == cases
