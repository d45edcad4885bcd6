"""Gradient-boosted regression trees over the pooled feature table.

One model is trained on the rows of all series together.  The rows stay spread
over the tasks of one barrier stage, which runs all rounds: in each step a task
bins its own rows, and the tasks exchange only their histograms.  An exchange
takes about a second whatever the size of the table, one for each level of a
tree; up to ``ROWS_PER_TASK`` rows there is one task, which shares its rows among
up to four processes and so keeps as many cores busy.  The stage needs a free
core for each of its tasks at once; if an executor is lost, it starts again.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundcast.kernels.boosting import BoostParams, Trees, grow, grow_in_processes
from fundcast.operators.features import FEATURE_ORDER, SIZES
from fundcast.runtime import write_table

#: Rows of one training task, roughly.
ROWS_PER_TASK = 500_000


def validation_flag(df: DataFrame, keys: list[str], ts: str, frac: float = 0.1) -> DataFrame:
    """Mark the last ``round(frac * n)`` rows of each key (halves to even) as validation."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return df.withColumn("is_valid", F.row_number().over(w) <= F.bround(F.lit(frac) * n, 0))


@dataclass
class BoostRun:
    """The kept ``model`` and the validation error after every round trained; ``best_round`` counts from 1, 0 without training rows."""

    model: Trees
    valid_rmse: list[float]
    best_round: int


def fit_trees(rows: DataFrame, keys: list[str], path: str, p: BoostParams = BoostParams()) -> BoostRun:
    """Train on the rows of ``rows`` (``features``, ``label``, ``is_valid``) that are not for validation; keep the best round.

    ``keys`` tell rows apart, so that a row is sampled in the same rounds
    wherever it lies.  The trees are written to ``path``, one row each.
    """
    width = len(FEATURE_ORDER)
    shares = [i / p.bins for i in range(1, p.bins)]
    quantiles = rows.where("NOT is_valid").agg(*[F.percentile_approx(F.get("features", F.lit(i)), shares) for i in range(width)]).first()
    cuts = [np.unique(np.array(q or [], float)) for q in quantiles]
    tasks = min(rows.count() // ROWS_PER_TASK + 1, rows.sparkSession.sparkContext.defaultParallelism)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = BarrierTaskContext.get()

        def total(part: np.ndarray) -> np.ndarray:
            parts = context.allGather(b64encode(part.astype(float).tobytes()).decode())
            return sum(np.frombuffer(b64decode(text)) for text in parts).reshape(part.shape)

        parts = [(np.zeros((0, width)), np.zeros(0), np.zeros(0, bool), np.zeros(0, np.uint64))]
        for batch in batches:
            features, label, is_valid, key = (c.flatten() if c.type.num_fields else c for c in batch.columns)
            parts.append((features.to_numpy(zero_copy_only=False).reshape(-1, width), label.to_numpy(zero_copy_only=False),
                          is_valid.to_numpy(zero_copy_only=False), key.to_numpy().view(np.uint64)))
        x, y, valid, key = map(np.concatenate, zip(*parts))
        order = np.argsort(key)
        known = x[order], y[order], valid[order], key[order], cuts, p
        trees, errors = grow_in_processes(*known) if tasks == 1 else grow(*known, total)
        if context.partitionId() == 0:
            yield pa.RecordBatch.from_pydict({
                "round": pa.array(range(1, len(errors) + 1), pa.int32()), "base": pa.array([trees.base] * len(errors), pa.float64()),
                "valid_rmse": pa.array(errors, pa.float64()), "feature": pa.array(list(trees.feature), pa.list_(pa.int64())),
                **{c: pa.array(list(getattr(trees, c)), pa.list_(pa.float64())) for c in ("threshold", "gain", "value")}})

    keyed = rows.select("features", F.col("label").cast("double"), "is_valid", F.xxhash64(*keys).alias("key"))
    grown = write_table(keyed.repartition(tasks).mapInArrow(
        train, "round int, base double, valid_rmse double, feature array<long>, threshold array<double>, gain array<double>,"
        " value array<double>", barrier=True), path).orderBy("round").toPandas()
    if grown.empty:
        return BoostRun(Trees(np.nan, p.learning_rate, *[np.zeros((0, 1))] * 4), [], 0)
    trees = Trees(grown["base"][0], p.learning_rate, *[np.stack(grown[c]) for c in ("feature", "threshold", "gain", "value")])
    best = int(grown["valid_rmse"].fillna(np.inf).argmin()) + 1
    return BoostRun(trees.first(best), grown["valid_rmse"].tolist(), best)


def with_prediction(df: DataFrame, model: Trees, features: str = "features") -> DataFrame:
    """``df`` with the model's ``prediction``; NULL where a feature is missing."""
    @F.pandas_udf(T.DoubleType())
    def predict(x: pd.Series) -> pd.Series:
        return pd.Series(model.predict(np.array(x.tolist(), float).reshape(len(x), -1)))

    return df.withColumn("prediction", predict(features))


def error_removed(model: Trees) -> np.ndarray:
    """Each feature's share of the squared training error that all splits remove; all 0 if there are none."""
    removed = np.bincount(model.feature.astype(int).ravel(), model.gain.ravel(), len(FEATURE_ORDER))
    return removed / (removed.sum() or 1.0)


# --------------------------------------------------------------------------- recursive forecasting

def target_features(recent: np.ndarray, total: np.ndarray, count: np.ndarray) -> dict[str, np.ndarray]:
    """Causal target features of the next month, for many series at once, from their last 12 values, sum and count."""
    last, before = recent[:, -1], recent[:, -2]
    change = np.divide(last, before, out=np.ones_like(last), where=before != 0) - 1
    return {"y_diff": last - before, "y_pct": change, "y_expmean": total / count,
            **{f"y_lag{k}": recent[:, -k] for k in (1, 2, 3)},
            **{f"y_roll{n}": recent[:, -n:].mean(axis=1) for n in SIZES},
            **{f"y_std{n}": recent[:, -n:].std(axis=1, ddof=1) for n in SIZES}}


def recursive_forecast(predict: Callable[[np.ndarray], np.ndarray], history: DataFrame, future: DataFrame, keys: list[str],
                       ts: str = "period_date") -> DataFrame:
    """Feed each month's prediction back as history for the next one.

    ``predict`` takes rows of features in the model's order.  Each series is one
    row: its target values and its ``future`` feature rows by ``step``.  A task
    takes its series through all steps together, in one pass.

    The change from a value of exactly 0 counts as 0.  A series whose features
    are not all known, such as one with too short a history, gets a row per step
    with a NULL prediction.
    """
    known = [c for c in FEATURE_ORDER if not c.startswith("y_")]
    values = history.where("y IS NOT NULL").groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(ts, "y")))["y"].alias("past"))
    months = future.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(
        "step", ts, F.array(*[F.col(c).cast("double") for c in known]).alias("x")))).alias("m"))
    series = values.join(months, keys).select(*keys, "past", F.col("m.step").alias("step"), F.col(f"m.{ts}").alias(ts), F.col("m.x").alias("x"))

    def forecast(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            recent = np.array([np.concatenate((np.full(12, np.nan), past))[-12:] for past in batch["past"]]).reshape(-1, 12)
            total, count = (np.array([f(past) for past in batch["past"]], float) for f in (np.sum, len))
            steps = batch["step"].map(len).to_numpy()
            ahead = np.full((len(batch), steps.max(initial=0), len(known)), np.nan)
            for i, x in enumerate(batch["x"]):
                ahead[i, :len(x)] = np.stack(x)
            found = np.empty(ahead.shape[:2])
            for h in range(ahead.shape[1]):
                features = target_features(recent, total, count) | dict(zip(known, ahead[:, h].T))
                found[:, h] = new = predict(np.stack([features[c] for c in FEATURE_ORDER], axis=1))
                recent, total, count = np.column_stack((recent[:, 1:], new)), total + new, count + 1
            out = batch[[*keys, "step", ts]].explode(["step", ts])
            yield out.assign(step=out["step"].astype(int), prediction=np.concatenate([row[:n] for row, n in zip(found, steps)] or [[]]))

    schema = T.StructType([*[series.schema[k] for k in keys], T.StructField("step", T.IntegerType()), T.StructField(ts, T.DateType()),
                           T.StructField("prediction", T.DoubleType())])
    return series.mapInPandas(forecast, schema)
