"""Boosted regression trees on binned features (numpy only).

``grow`` sees the rows of one task and needs only sums over all rows, which the
caller adds up across tasks.  So every task grows the same trees.

Trees are complete: a node that is not split sends all its rows left.  Node
``i`` has the children ``2i + 1`` and ``2i + 2``.
"""

from __future__ import annotations

import mmap
from collections.abc import Callable
from dataclasses import dataclass, fields
from itertools import cycle
from multiprocessing import get_context

import numpy as np

#: Most processes that share the rows of one task, and the rows from which another one pays.
PROCESSES, ROWS_PER_PROCESS = 4, 20_000
#: Seconds after which a process gives up on the others.
STALLED = 600


@dataclass(frozen=True)
class BoostParams:
    depth: int = 5
    learning_rate: float = 0.01
    row_share: float = 0.8
    column_share: float = 0.8
    bins: int = 256
    max_rounds: int = 10_000
    patience: int = 50
    seed: int = 42


@dataclass
class Trees:
    """``base`` plus ``learning_rate`` times the leaf value that each tree gives a row.

    ``feature``, ``threshold`` and ``gain`` have a column per inner node: rows
    with a value up to the threshold go left; ``gain`` is the squared error that
    the split removes.  ``value`` has a column per leaf.
    """

    base: float
    learning_rate: float
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    def first(self, rounds: int) -> Trees:
        """The model with that many trees."""
        return Trees(self.base, self.learning_rate, *[getattr(self, f.name)[:rounds] for f in fields(self)[2:]])

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predictions for rows of features; NaN where a feature is missing."""
        out, trees = np.full(len(x), np.nan), np.arange(len(self.value))
        for i in range(0, len(x), 1024):  # bounds the table of rows by trees
            part = x[i:i + 1024]
            node = np.zeros((len(part), len(trees)), np.int64)
            while len(trees) and node[0, 0] < self.feature.shape[1]:
                right = np.take_along_axis(part, self.feature[trees, node], axis=1) > self.threshold[trees, node]
                node = 2 * node + 1 + right
            leaf = node - self.feature.shape[1]
            out[i:i + 1024] = self.base + self.learning_rate * self.value[trees, leaf].sum(axis=1)
        return np.where(np.isnan(x).any(axis=1), np.nan, out)


def sampled(keys: np.ndarray, turn: int, share: float) -> np.ndarray:
    """About ``share`` of the rows, other ones each turn, by their key alone and not by the task that holds them."""
    mixed = keys ^ np.uint64(turn * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return (mixed ^ (mixed >> np.uint64(31))) < np.uint64(int(share * (1 << 64)))


def packed(left_over: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, float]:
    """One number per row whose sums tell both how many of the ``used`` rows they hold and what is left over there; and the unit that counts a row.

    The unit is over twice any possible sum of ``left_over``, which is rounded so
    that no sum loses a digit: to 2**-18 of its greatest value or less for
    100,000 rows, and finer for fewer.
    """
    most = 2.0 ** np.ceil(np.log2(len(used) + 1))
    unit = 4 * most * 2.0 ** np.ceil(np.log2(max(np.abs(left_over).max(initial=0), 1e-200)))
    return np.where(used, (left_over + unit * most) - unit * most + unit, 0.0), unit


def histograms(bins: np.ndarray, columns: np.ndarray, rows: np.ndarray | None, node: np.ndarray | None, weights: np.ndarray, unit: float,
               width: int, n_bins: int) -> np.ndarray:
    """Sum of what is left over and count of ``rows`` by column, node and bin, from their ``packed`` weights; without ``rows``, of all in one node."""
    both, start = np.empty((len(columns), width * n_bins)), None if node is None else node * n_bins
    for i, column in enumerate(columns):
        at = bins[column]
        if rows is not None:
            at = start + at.take(rows, mode="clip")  # all row numbers exist; "clip" skips a slow check
        both[i] = np.bincount(at, weights, width * n_bins)
    count = np.rint(both / unit)
    return np.stack((both - count * unit, count)).reshape(2, len(columns), width, n_bins)


def split_gains(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Squared error that each split removes, for each row of its node, from the running sums and counts by column, node and bin.

    It works in place, as new tables of this size cost more than the sums.
    """
    s, n = sums[0, :, -1:], counts[0, :, -1:]
    off = counts * (s / np.maximum(n, 1))
    np.subtract(sums, off, out=off)  # by how much the left side differs from its share
    off *= off
    parted = n - counts
    parted *= counts
    off /= np.maximum(parted, 0.5, out=parted)  # 0 where one side is empty: then nothing is off but by rounding
    return off


def grow(x: np.ndarray, y: np.ndarray, valid: np.ndarray, keys: np.ndarray, cuts: list[np.ndarray], p: BoostParams,
         total: Callable[[np.ndarray], np.ndarray]) -> tuple[Trees, np.ndarray]:
    """Trees fitted to the rows that are not ``valid``, and the root mean squared error on the ``valid`` ones after each.

    Stops after ``patience`` rounds without a smaller error.  ``cuts`` are the
    thresholds that splits may use, by feature; ``total`` adds an array up over
    all tasks.
    """
    n_features, n_bins = len(cuts), max(map(len, cuts), default=0) + 1
    bins = np.zeros((n_features, len(y)), np.min_scalar_type(n_bins - 1))
    for f, c in enumerate(cuts):
        bins[f] = np.searchsorted(c, x[:, f])
    each = np.arange(len(y))
    rng, inner = np.random.default_rng(p.seed), (1 << p.depth) - 1
    y_sum, n_train, n_valid = total(np.array([y[~valid].sum(), (~valid).sum(), valid.sum()], float))
    base = y_sum / n_train if n_train else np.nan
    fitted, grown, errors = np.full(len(y), base), [], []
    while n_train and len(errors) < p.max_rounds and len(errors) - int(np.argmin(errors or [0])) <= p.patience:
        left_over, used = y - fitted, ~valid & sampled(keys, len(errors) + p.seed, p.row_share)
        weights, unit = packed(left_over, used)
        columns = np.sort(rng.permutation(n_features)[:max(1, round(p.column_share * n_features))])
        feature, threshold, gain = np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner)
        node = np.zeros(len(y), np.int64)
        for level in range(p.depth):
            width = 1 << level
            if level == 0:
                found = total(histograms(bins, columns, None, None, weights, unit, 1, n_bins))
            else:  # only each pair's smaller node is counted; the other one is what it leaves of their parent
                smaller = 2 * np.arange(width // 2) + (2 * n_left > n)
                few = np.flatnonzero(np.isin(np.arange(width), smaller).take(node, mode="clip") & used)
                part = total(histograms(bins, columns, few, node[few] >> 1, weights[few], unit, width // 2, n_bins))
                parent, found = found, np.empty((2, len(columns), width, n_bins))
                found[:, :, smaller], found[:, :, smaller ^ 1] = part, parent - part
            sums, counts = found.cumsum(axis=3)
            s, n = sums[0, :, -1], counts[0, :, -1]
            removed = split_gains(sums, counts)
            # Less exact, so that ties do not hang on the order of additions.
            best = removed.transpose(1, 0, 2).astype(np.float32, order="C").reshape(width, -1).argmax(axis=1)
            column, cut = np.divmod(best, n_bins)
            most = removed[column, np.arange(width), cut] * n
            split, here = most > 1e-12 * n, slice(width - 1, 2 * width - 1)
            cut = np.where(split, cut, n_bins)
            feature[here] = np.where(split, columns[column], 0)
            threshold[here] = [cuts[f][c] if c < n_bins else np.inf for f, c in zip(feature[here], cut)]
            gain[here] = np.where(split, most, 0.0)
            at = (feature[here] * len(y)).take(node, mode="clip")
            at += each
            right = bins.ravel().take(at, mode="clip") > cut.take(node, mode="clip")
            node += node
            node += right
            last = np.minimum(cut, n_bins - 1)
            left, n_left = sums[column, np.arange(width), last], counts[column, np.arange(width), last]
        value = np.stack([left / np.maximum(n_left, 1), (s - left) / np.maximum(n - n_left, 1)], axis=1).ravel()
        fitted += p.learning_rate * value.take(node, mode="clip")
        grown.append((feature, threshold, gain, value))
        squared = total(np.array([((y - fitted)[valid] ** 2).sum()]))[0]
        errors.append(float(np.sqrt(squared / n_valid)) if n_valid else np.nan)
    shapes = (inner, inner, inner, inner + 1)
    parts = [np.stack(part) for part in zip(*grown)] if grown else [np.zeros((0, k)) for k in shapes]
    return Trees(base, p.learning_rate, parts[0].astype(np.int64), *parts[1:]), np.array(errors)


def grow_in_processes(x: np.ndarray, y: np.ndarray, valid: np.ndarray, keys: np.ndarray, cuts: list[np.ndarray],
                      p: BoostParams) -> tuple[Trees, np.ndarray]:
    """``grow`` for all rows of one task, divided among processes that add up their sums in shared memory.

    How many there are depends on the rows alone, so that a rerun elsewhere
    adds in the same order.
    """
    shares = min(PROCESSES, len(y) // ROWS_PER_PROCESS + 1)
    if shares == 1:
        return grow(x, y, valid, keys, cuts, p, lambda part: part)
    context = get_context("fork")
    most = 2 * len(cuts) * (1 << p.depth) * (max(map(len, cuts)) + 1)
    # Two sets of sums, used in turn: nobody writes to one that others still read.
    sums = np.frombuffer(mmap.mmap(-1, 2 * shares * most * 8)).reshape(2, shares, most)
    all_wrote = context.Barrier(shares)

    def grow_share(i: int) -> tuple[Trees, np.ndarray]:
        sets = cycle(sums)

        def total(part: np.ndarray) -> np.ndarray:
            written = next(sets)[:, :part.size]
            written[i] = part.ravel()
            all_wrote.wait(STALLED)
            return written.sum(axis=0).reshape(part.shape)

        rows = slice(i * len(y) // shares, (i + 1) * len(y) // shares)
        return grow(x[rows], y[rows], valid[rows], keys[rows], cuts, p, total)

    others = [context.Process(target=grow_share, args=(i,), daemon=True) for i in range(1, shares)]
    for process in others:
        process.start()
    grown = grow_share(0)
    for process in others:
        process.join()
    return grown
