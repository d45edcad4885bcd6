"""Boosted trees: training, stopping, tasks that share the work, importance and the recursive forecast."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from fundcast.kernels import boosting as kernel
from fundcast.kernels.boosting import BoostParams, grow
from fundcast.operators import boosting
from fundcast.operators.features import FEATURE_ORDER, REGRESSOR_COLUMNS, feature_array, forecast_features
from fundcast.plans import forecast

N = len(FEATURE_ORDER)


def month(i):
    return dt.date(2010 + i // 12, i % 12 + 1, 1)


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: a step in one feature, a slope in another, one constant feature."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(900, N))
    x[:, 4] = 7.0
    y = 3.0 * (x[:, 0] > 0.2) + x[:, 1] + rng.normal(scale=0.3, size=900)
    return x, y, np.arange(900) % 10 == 0


def test_one_tree_by_hand():
    x = np.array([[1.0], [2.0], [3.0], [4.0]])
    y = np.array([0.0, 0.0, 10.0, 12.0])
    p = BoostParams(depth=1, learning_rate=0.5, row_share=0.9999999, max_rounds=1)
    trees, errors = grow(x, y, np.zeros(4, bool), np.arange(4, dtype=np.uint64), [x[:, 0]], p, lambda a: a)
    assert (trees.base, trees.feature.tolist(), trees.threshold.tolist(), trees.value.tolist()) == (5.5, [[0]], [[2.0]], [[-5.5, 5.5]])
    assert trees.gain.tolist() == [[121.0]]  # 123 of squared error before the split, 2 after it
    assert trees.predict(np.array([[0.0], [2.0], [2.1], [np.nan]])) == pytest.approx([2.75, 2.75, 8.25, np.nan], nan_ok=True)


def test_training_stops_in_order_and_keeps_the_best_round(rows):
    x, y, valid = rows
    cuts = [np.unique(np.quantile(x[:, f], np.arange(1, 64) / 64)) for f in range(N)]
    p = BoostParams(learning_rate=0.3, patience=7)
    trees, errors = grow(x, y, valid, np.arange(900, dtype=np.uint64), cuts, p, lambda a: a)
    best = int(np.argmin(errors))
    assert len(errors) == best + 1 + 7
    assert errors[best] < np.std(y)
    for rounds in (1, best + 1, len(errors)):
        e = (y - trees.first(rounds).predict(x))[valid]
        assert np.sqrt((e ** 2).mean()) == pytest.approx(errors[rounds - 1])


def test_only_the_smaller_node_of_a_pair_is_counted(rows):
    x, y, valid = rows
    counted = []

    def total(part):
        if part.ndim == 4:
            counted.append((part.shape[2], part[1, 0].sum()))
        return part

    cuts = [np.unique(np.quantile(x[:, f], np.arange(1, 64) / 64)) for f in range(N)]
    grow(x, y, valid, np.arange(900, dtype=np.uint64), cuts, BoostParams(depth=3, max_rounds=1), total)
    assert [nodes for nodes, _ in counted] == [1, 1, 2]
    assert all(n <= counted[0][1] / 2 for _, n in counted[1:])


def test_one_pass_over_a_column_tells_sums_and_counts(rows, monkeypatch):
    x, y, valid = rows
    bins, used, node = np.minimum(np.abs(x.T * 3), 7).astype(np.uint8), np.flatnonzero(~valid), np.arange(900) % 4
    weights, unit = kernel.packed(y, ~valid)
    passes, count = [], np.bincount
    monkeypatch.setattr(np, "bincount", lambda *a: passes.append(1) or count(*a))
    found = kernel.histograms(bins, np.array([0, 5]), used, node[used], weights[used], unit, 4, 8)
    assert len(passes) == 2 and found.shape == (2, 2, 4, 8)
    for i, column in enumerate((0, 5)):
        for k in range(4):
            here = [(node == k) & ~valid & (bins[column] == b) for b in range(8)]
            assert found[1, i, k].tolist() == [h.sum() for h in here]
            assert found[0, i, k] == pytest.approx([y[h].sum() for h in here], abs=1e-7)


def test_processes_that_share_a_task_grow_the_same_trees(rows, monkeypatch):
    x, y, valid = rows
    cuts = [np.unique(np.quantile(x[:, f], np.arange(1, 64) / 64)) for f in range(N)]
    known = x, y, valid, np.arange(900, dtype=np.uint64), cuts, BoostParams(learning_rate=0.3, patience=7)
    alone, errors = grow(*known, lambda a: a)
    monkeypatch.setattr(kernel, "ROWS_PER_PROCESS", 300)
    held = []
    monkeypatch.setattr(kernel, "grow", lambda x, *more: held.append(len(x)) or grow(x, *more))
    shared, shared_errors = kernel.grow_in_processes(*known)
    assert held == [225]  # this process's share of the 900 rows
    assert shared_errors == pytest.approx(errors) and (shared.feature == alone.feature).all()
    assert shared.value == pytest.approx(alone.value)


def test_tasks_that_share_the_rows_grow_the_same_trees(spark, rows, monkeypatch, scratch):
    x, y, valid = rows
    table = spark.createDataFrame([(i, a.tolist(), float(b), bool(v)) for i, (a, b, v) in enumerate(zip(x, y, valid))],
                                  "id long, features array<double>, label double, is_valid boolean")
    p = BoostParams(learning_rate=0.2, max_rounds=3)
    alone = boosting.fit_trees(table, ["id"], f"{scratch}/alone", p)
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 300)
    shared = boosting.fit_trees(table, ["id"], f"{scratch}/shared", p)
    assert shared.best_round == alone.best_round and shared.valid_rmse == pytest.approx(alone.valid_rmse)
    assert (shared.model.feature == alone.model.feature).all() and (shared.model.threshold == alone.model.threshold).all()
    share = boosting.error_removed(alone.model)
    assert share.sum() == pytest.approx(1) and share[4] == 0 and share[0] > share[1] > max(np.delete(share, [0, 1]))
    got = boosting.with_prediction(table, alone.model).orderBy("id").toPandas()["prediction"]
    assert got.to_numpy() == pytest.approx(alone.model.predict(x))


def test_no_training_rows_give_no_predictions(spark, scratch):
    table = spark.createDataFrame([(1, [0.0] * N, 1.0, True)], "id long, features array<double>, label double, is_valid boolean")
    run = boosting.fit_trees(table, ["id"], f"{scratch}/none")
    assert run.best_round == 0 and boosting.with_prediction(table, run.model).first().prediction is None


def future_rows(spark, regions, start, steps):
    known = [c for c in FEATURE_ORDER if not c.startswith("y_")]
    return spark.createDataFrame([(r, h, month(start + h), *[1.0] * len(known)) for r in regions for h in range(1, steps + 1)],
                                 "region_id long, step int, period_date date, " + ", ".join(f"{c} double" for c in known))


def test_recursion_of_a_linear_model(spark):
    def last_and_half_the_difference(x):
        """Stands for trained trees; its recursion is exact."""
        found = x[:, FEATURE_ORDER.index("y_lag1")] + 0.5 * x[:, FEATURE_ORDER.index("y_diff")]
        return np.where(np.isnan(x).any(axis=1), np.nan, found)

    flat = [5.0] * 10 + [1.0, 0.0, 2.0]
    history = spark.createDataFrame([(1, month(i), float(i * i)) for i in range(15)] + [(2, month(i), 1.0) for i in range(5)]
                                    + [(3, month(i), v) for i, v in enumerate(flat)], "region_id long, period_date date, y double")
    found = boosting.recursive_forecast(last_and_half_the_difference, history, future_rows(spark, (1, 2, 3), 14, 3), ["region_id"])
    rows = {(r.region_id, r.step): (r.period_date, r.prediction) for r in found.collect()}
    assert [rows[1, h] for h in (1, 2, 3)] == [(month(15), 209.5), (month(16), 216.25), (month(17), 219.625)]
    assert [rows[2, h][1] for h in (1, 2, 3)] == [None] * 3  # too short
    assert [rows[3, h][1] for h in (1, 2, 3)] == [3.0, 3.5, 3.75]  # a change from 0


def test_recursion_uses_the_features_of_training(spark):
    rng = np.random.default_rng(5)
    values = [(1, month(i), *rng.normal(5, 1, 5).tolist()) for i in range(40)]
    wide = spark.createDataFrame(values, "region_id long, period_date date, y double, " + ", ".join(f"{c} double" for c in REGRESSOR_COLUMNS))
    weights = rng.normal(size=N)
    last = forecast_features(wide, ["region_id"]).orderBy("period_date").select("*", feature_array().alias("x")).collect()[-1]
    known = [c for c in FEATURE_ORDER if not c.startswith("y_")]
    future = spark.createDataFrame([(1, 1, last.period_date, *[float(last[c]) for c in known])],
                                   "region_id long, step int, period_date date, " + ", ".join(f"{c} double" for c in known))
    got = boosting.recursive_forecast(lambda x: x @ weights, wide.where(f"period_date < '{last.period_date}'"), future, ["region_id"]).first()
    assert got.prediction == pytest.approx(float(np.array(last.x) @ weights))


def test_pooled_model_over_the_panel(spark, tiny_dir):
    fit = forecast.gbt_fit(spark, tiny_dir).first()
    curve = forecast.gbt_best_iteration(spark, tiny_dir).toPandas()
    best = curve[curve["best"]].iloc[0]
    assert fit.rounds == best["round"] and fit.valid_rmse == pytest.approx(best["valid_rmse"]) and fit.valid_rmse < fit.label_std
    assert best["valid_rmse"] == curve["valid_rmse"].min() and len(curve) == best["round"] + 50
    shares = forecast.gbt_feature_importance(spark, tiny_dir).toPandas().sort_values("importance_rank")
    assert shares["importance"].sum() == pytest.approx(1) and shares["importance"].is_monotonic_decreasing
    assert set(shares.dropna(subset=["mean_abs_r"])["feature"]) == set(REGRESSOR_COLUMNS) and len(shares) == N
