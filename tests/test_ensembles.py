import random

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from quarry.operators.bagged_trees import fit_forest, tree_classes, tree_shares
from quarry.plans import ensembles


def test_running_votes_equal_those_of_each_tree(spark):
    rng = random.Random(2)
    points = [(x := rng.random(), y := rng.random(), int(x + y + rng.gauss(0, 0.2) > 1)) for _ in range(3000)]
    data = spark.createDataFrame(points, "x double, y double, label int")
    rows = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(data)
    forest = RandomForestClassifier(numTrees=5, maxDepth=4, seed=1).fit(rows)
    local = rows.collect()
    votes = [[tree.predict(r.features) for tree in forest.trees] for r in local]
    want = {n: sum((2 * sum(v[:n]) > n) == (r.label == 1) for v, r in zip(votes, local)) for n in range(1, 6)}
    assert {r.trees: r.right for r in ensembles.running_accuracy(forest, rows).collect()} == want

    sweep = {r.trees: r for r in ensembles.sweep_ensemble_sizes(data, ["x", "y"], 15, 3).collect()}
    assert sorted(sweep) == list(range(1, 16)) and all(r.train_accuracy > r.test_accuracy > 0.7 for r in sweep.values())
    assert sweep[15].test_accuracy > sweep[1].test_accuracy


def test_trees_on_counts_equal_trees_on_rows():
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 6, (4000, 2))
    label = ((bins.sum(axis=1) > 5) ^ (rng.random(4000) < 0.1)).astype(int)
    cells, cell, n = np.unique(np.column_stack([bins, label]), axis=0, return_inverse=True, return_counts=True)
    by_row = tree_classes(bins, label, np.ones(4000), 4)
    assert (tree_classes(cells[:, :2], cells[:, 2], n, 4)[cell.ravel()] == by_row).all()
    assert len(set(by_row)) == 2 and (by_row == label).mean() > 0.7
    deep = tree_classes(bins, label, np.ones(4000), 30)
    share = {tuple(b): label[(bins == b).all(axis=1)].mean() for b in np.unique(bins, axis=0)}
    assert all(c == (share[tuple(b)] > 0.5) for b, c in zip(bins, deep))


def test_sweep_counts_rows_once_whatever_their_number(spark):
    jobs = spark.sparkContext.statusTracker()
    data = spark.range(5000).selectExpr("cast(id % 83 as double) x", "cast(id % 41 as double) y", "cast((id * 7919) % 100 < id % 83 as int) label")
    spark.sparkContext.setJobGroup("sweep", "sweep")
    found = ensembles.sweep_ensemble_sizes(data, ["x", "y"], 9, 4).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(found) == 9 and len(jobs.getJobIdsForGroup("sweep")) < 20  # not several for each split and level


def test_shares_of_a_counted_tree_equal_those_of_a_tree_on_rows(spark):
    rng = np.random.default_rng(5)
    bins = rng.integers(0, 8, (3000, 2))
    label = (rng.random(3000) < 1 / (1 + np.exp(4 - bins[:, 0] + 0.3 * bins[:, 1]))).astype(int)
    cells = np.indices((8, 8)).reshape(2, -1).T
    zeros, ones = [np.bincount(bins[label == y] @ [8, 1], minlength=64) for y in (0, 1)]
    share, fall = tree_shares(cells, zeros, ones, 4, 2, rng)
    rows = spark.createDataFrame([(float(a), float(b), int(y)) for (a, b), y in zip(bins, label)], "x double, y double, label int")
    assemble = VectorAssembler(inputCols=["x", "y"], outputCol="features")
    tree = DecisionTreeClassifier(maxDepth=4).fit(assemble.transform(rows))
    every = spark.createDataFrame([(float(a), float(b)) for a, b in cells], "x double, y double")
    want = {(r.x, r.y): r.probability[1] for r in tree.transform(assemble.transform(every)).collect()}
    assert np.allclose(share, [want[a, b] for a, b in cells.tolist()])
    assert np.allclose(fall / fall.sum(), tree.featureImportances.toArray())


def test_a_forest_reads_rows_once_whatever_its_trees(spark):
    jobs = spark.sparkContext.statusTracker()
    data = spark.range(5000).selectExpr("cast(id % 83 as double) x", "cast(id % 41 as double) y", "cast((id * 7919) % 83 < id % 83 as int) label")
    spark.sparkContext.setJobGroup("forest", "forest")
    forest = fit_forest(data, ["x", "y"], F.rand(1), 20, 10, 1, 3)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs.getJobIdsForGroup("forest")) < 10  # not one for each level
    found = forest.transform(data, each=True).collect()
    assert len(found) == 5000 and all(len(r.trees) == 20 and abs(np.mean(r.trees) - r.positive) < 1e-9 for r in found)
    assert np.allclose(forest.score(np.array([[r.x, r.y] for r in found])), [r.positive for r in found])
    assert np.mean([(r.positive > 0.5) == r.label for r in found]) > 0.7 and abs(forest.importances.sum() - 1) < 1e-9
