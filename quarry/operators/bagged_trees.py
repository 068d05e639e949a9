"""Bagged decision trees on rows counted by bins.

A tree that splits between bins sees no difference between rows of the same bins
and label. Spark counts such rows once; trees are then grown on the counts, which
stay as few as the bins allow however many rows there are. A bootstrap sample draws
each row a Poisson(1) number of times, so n equal rows together Poisson(n) times.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bin_bounds(rows: DataFrame, features: list[str], draw: Column, bins: int = 32, most_points: int = 100_000) -> list[list[float]]:
    """Bounds between ``bins`` about equally full bins of each feature, the infinite ones included.

    They are quantiles of about ``most_points`` rows at most, those with the smallest ``draw``, a
    number from 0 to 1 that depends on the row alone.
    """
    share = most_points / max(rows.count(), 1)
    points = np.array(rows.where(draw <= share).select(*[F.col(f).cast("double") for f in features]).collect(), dtype=float)
    inner = np.quantile(points, np.arange(1, bins) / bins, axis=0, method="higher").T
    return [[-np.inf, *map(float, np.unique(cuts)), np.inf] for cuts in inner]


def binned(rows: DataFrame, features: list[str], bounds: list[list[float]]) -> DataFrame:
    """``rows`` with the array ``bins``: the place of each feature among the bins between its bounds."""
    places = [f"__bin{i}" for i in range(len(features))]
    placed = Bucketizer(splitsArray=bounds, inputCols=features, outputCols=places).transform(rows)
    return placed.withColumn("bins", F.array(*[F.col(p).cast("int") for p in places])).drop(*places)


def _disorder(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Entropy of the labels times their number."""
    log = lambda n: n * np.log(np.maximum(n, 1))
    return log(zeros + ones) - log(zeros) - log(ones)


def tree_classes(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, levels: int) -> np.ndarray:
    """The class, 0 or 1, that a tree grown on weighted rows gives to each row, those of weight 0 included.

    All features are tried at every split, by entropy, and nodes are split while that helps.
    """
    width, n_features = int(bins.max()) + 1, bins.shape[1]
    node, by_label = np.zeros(len(bins), dtype=np.int64), [weight * (label == y) for y in (0, 1)]
    for _ in range(levels):
        nodes = int(node.max()) + 1
        # Weight of each label up to each bin: node, feature, bin.
        upto = [np.stack([np.bincount(node * width + bins[:, f], w, nodes * width).reshape(nodes, width).cumsum(axis=1)
                          for f in range(n_features)], axis=1) for w in by_label]
        total = [u[:, :1, -1:] for u in upto]
        left = _disorder(*upto) + _disorder(*[t - u for t, u in zip(total, upto)])
        gain = (_disorder(*total) - left).reshape(nodes, -1)
        best = gain.argmax(axis=1)
        split = gain[np.arange(nodes), best] > 1e-9
        if not split.any():
            break
        feature, cut = best // width, best % width
        above = split[node] & (bins[np.arange(len(bins)), feature[node]] > cut[node])
        node = 2 * node + above
        node = (np.cumsum(np.bincount(node) > 0) - 1)[node]  # numbered without gaps
    zeros, ones = [np.bincount(node, w) for w in by_label]
    return (ones > zeros)[node].astype(np.int64)


def _gini(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Gini impurity of the labels times their number."""
    return 2 * zeros * ones / np.maximum(zeros + ones, 1)


def tree_shares(bins: np.ndarray, zeros: np.ndarray, ones: np.ndarray, levels: int, tried: int,
                rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The share of label 1 that a tree gives to each cell, and how much each feature lowers the impurity.

    ``bins`` has a row for each cell, ``zeros`` and ``ones`` its labels in the tree's sample, maybe none.
    Each node splits by the best of ``tried`` random features. Splits whose leaves all predict
    the same class are taken back.
    """
    width, n_features = int(bins.max()) + 1, bins.shape[1]
    node, open_ = np.zeros(len(bins), np.int64), np.arange(len(bins))  # cells in nodes that may still split
    grown, gains = [], []
    for level in range(levels + 1):
        nodes = int(node.max()) + 1
        total = [np.bincount(node[open_], w[open_], nodes) for w in (zeros, ones)]
        grown.append((open_, node[open_], total))
        if level == levels:
            break
        best, feature, cut = np.zeros(nodes), np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
        use = rng.random((nodes, n_features)).argsort(axis=1).argsort(axis=1) < tried
        for f in range(n_features):
            at = node[open_] * width + bins[open_, f]
            left = [np.bincount(at, w[open_], nodes * width).reshape(nodes, width).cumsum(axis=1) for w in (zeros, ones)]
            gain = _gini(*total)[:, None] - _gini(*left) - _gini(*[t[:, None] - u for t, u in zip(total, left)])
            own = gain.argmax(axis=1)
            better = use[:, f] & (gain[np.arange(nodes), own] > best + 1e-9)
            best[better], feature[better], cut[better] = gain[better, own[better]], f, own[better]
        gains.append((best, feature))
        open_ = open_[best[node[open_]] > 0]
        if not len(open_):
            break
        own = node[open_]
        _, node[open_] = np.unique(2 * own + (bins[open_, feature[own]] > cut[own]), return_inverse=True)
    share = np.zeros(len(bins))
    for cells, own, (no, yes) in grown:
        share[cells] = (yes / np.maximum(no + yes, 1))[own]
    one, fall = share > 0.5, np.zeros(n_features)
    for k, (cells, own, (no, yes)) in reversed(list(enumerate(grown))):
        voted = np.bincount(own, one[cells], len(no)) / np.maximum(np.bincount(own, minlength=len(no)), 1)
        same = (voted == 0) | (voted == 1)
        alike = same[own]
        share[cells[alike]] = (yes / np.maximum(no + yes, 1))[own[alike]]
        if k < len(gains):
            best, feature = gains[k]
            fall += np.bincount(feature, best * ~same, n_features)
    return share, fall


class Forest(NamedTuple):
    """Trees as tables: the share of label 1 that each tree gives to each cell of bins."""

    features: list[str]
    bounds: list[list[float]]
    shares: np.ndarray
    #: The part of each feature in the fall of impurity, averaged over the trees.
    importances: np.ndarray

    def score(self, values: np.ndarray) -> np.ndarray:
        """The mean share of the trees for points whose features lie along the last axis. For use within tasks."""
        places = [np.searchsorted(b[1:-1], values[..., k], side="right") for k, b in enumerate(self.bounds)]
        return self.shares.mean(axis=0)[np.ravel_multi_index(places, [len(b) - 1 for b in self.bounds])]

    def transform(self, rows: DataFrame, each: bool = False) -> DataFrame:
        """``rows`` with ``positive``, the mean share of the trees; ``each`` adds the array ``trees`` with those of all."""
        return self.score_bins(binned(rows, self.features, self.bounds), each).drop("bins")

    def score_bins(self, rows: DataFrame, each: bool = False) -> DataFrame:
        """The same for rows whose features are given as ``bins``, see binned()."""
        table = pd.DataFrame({"__cell": np.arange(self.shares.shape[1]), "positive": self.shares.mean(axis=0)})
        if each:
            table["trees"] = self.shares.T.tolist()
        cell = F.lit(0).cast("long")
        for k, bounds in enumerate(self.bounds):
            cell = cell * (len(bounds) - 1) + F.col("bins")[k]
        return rows.withColumn("__cell", cell).join(
            F.broadcast(rows.sparkSession.createDataFrame(table)), "__cell").drop("__cell")


def fit_forest(rows: DataFrame, features: list[str], draw: Column, trees: int, levels: int, tried: int, seed: int) -> Forest:
    """A forest for the 0/1 ``label`` of ``rows``: each tree has its own bootstrap sample, see tree_shares() and bin_bounds().

    One pass counts the rows by label and bins. The tasks then grow the trees on the counts.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need no copy of this package
    spark, bounds = rows.sparkSession, bin_bounds(rows, features, draw)
    sizes = [len(b) - 1 for b in bounds]
    counts = np.zeros((2, int(np.prod(sizes))), np.int64)
    for r in binned(rows, features, bounds).groupBy("bins", "label").count().collect():
        counts[r["label"], np.ravel_multi_index(r["bins"], sizes)] = r["count"]
    shared = spark.sparkContext.broadcast(counts)
    grow = tree_shares

    def grown(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins = np.indices(sizes).reshape(len(sizes), -1).T
        for tree in (t for batch in batches for t in batch["id"]):
            rng = np.random.default_rng([seed, tree])
            share, fall = grow(bins, *rng.poisson(shared.value), levels, tried, rng)
            yield pd.DataFrame({"id": [tree], "share": [share.tobytes()], "fall": [(fall / max(fall.sum(), 1e-300)).tolist()]})

    found = sorted(spark.range(0, trees, 1, min(trees, 32)).mapInPandas(grown, "id long, share binary, fall array<double>").collect())
    return Forest(features, bounds, np.array([np.frombuffer(r["share"]) for r in found]), np.mean([r["fall"] for r in found], axis=0))
