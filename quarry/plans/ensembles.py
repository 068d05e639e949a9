"""How the accuracy of bagged trees grows with their number."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_hash, seeded_uniform
from quarry.operators import bagged_trees
from quarry.plans.tickets import FEATURES, SEED, ticket_data
from quarry.session import checkpoint


def leaf_classes(forest: RandomForestClassificationModel) -> list[np.ndarray]:
    """The class that each leaf of each tree predicts, leaves in the order in which the model numbers them."""
    return [np.array(re.findall(r"Predict: (\S+)", tree.toDebugString), float) for tree in forest.trees]


def running_accuracy(forest: RandomForestClassificationModel, rows: DataFrame, *groups: str) -> DataFrame:
    """How often the first 1, 2, ... trees of a two-class forest are right together: ``trees``, ``right`` and ``rows`` for each group.

    The trees vote, and 1 needs more than half of them. One pass serves all numbers of trees, and
    only sums leave the tasks.
    """
    classes = leaf_classes(forest)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes = np.arange(1, len(classes) + 1)
        for batch in batches:
            for key, part in batch.groupby(list(groups)) if groups else [((), batch)]:
                leaves = np.stack(part["leaves"].to_numpy()).astype(int)
                votes = np.cumsum([values[leaves[:, k]] for k, values in enumerate(classes)], axis=0)
                right = ((2 * votes > sizes[:, None]) == (part["label"].to_numpy() == 1)).sum(axis=1)
                yield pd.DataFrame({"trees": sizes, "right": right, "rows": len(part)} | dict(zip(groups, key)))

    kinds = "".join(f", {g} {rows.schema[g].dataType.simpleString()}" for g in groups)
    counted = forest.copy().setLeafCol("leaf").transform(rows).select("label", vector_to_array("leaf").alias("leaves"), *groups)
    return counted.mapInPandas(count, f"trees int, right long, rows long{kinds}").groupBy("trees", *groups).agg(
        F.sum("right").alias("right"), F.sum("rows").alias("rows"))


def sweep_ensemble_sizes(data: DataFrame, features: list[str], most: int, repeats: int, test_share: float = 0.3, seed: int = SEED) -> DataFrame:
    """Mean accuracy on training and test rows by the number of bagged trees, 1 to ``most``, over random splits.

    ``data`` has a 0/1 ``label``. For each split ``most`` trees are grown (entropy, 10 levels, all
    features, bootstrap samples); its first n trees are the ensemble of size n. Rows are dealt
    by a hash of their values and of the split, so that the result doesn't depend on partitions.
    One pass counts the rows of each split by label and bins; trees are grown and judged on the counts.
    Returns ``trees``, ``train_accuracy`` and ``test_accuracy``.
    """
    cloudpickle.register_pickle_by_value(bagged_trees)  # executors need no copy of this package
    tree_classes = bagged_trees.tree_classes
    text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in data.columns])
    tested = [F.count_if(F.pmod(seeded_hash(seed + split, F.col("text")), F.lit(10_000)) < 10_000 * test_share) for split in range(repeats)]
    data = data.withColumn("text", text)
    rows = bagged_trees.binned(data, features, bagged_trees.bin_bounds(data, features, seeded_uniform(seed, F.col("text"))))
    counts = checkpoint(rows.groupBy("bins", "label").agg(F.count("*").alias("n"), F.array(*tested).alias("tested")))
    sizes = np.arange(1, most + 1)

    def judge(key: tuple[int], part: pd.DataFrame) -> pd.DataFrame:
        part = part.assign(bins=part["bins"].map(tuple)).sort_values(["bins", "label"])  # draws go by this order
        bins, label, test = np.array(part["bins"].tolist()), part["label"].to_numpy(), part["test"].to_numpy()
        train = part["n"].to_numpy() - test
        rng = np.random.default_rng([seed, key[0]])
        votes, right = np.zeros(len(part), dtype=np.int64), []
        for size in sizes:
            votes += tree_classes(bins, label, rng.poisson(train), 10)
            hit = (2 * votes > size) == (label == 1)
            right.append((train[hit].sum() / max(train.sum(), 1), test[hit].sum() / max(test.sum(), 1)))
        return pd.DataFrame(right, columns=["train", "test"]).assign(trees=sizes)

    dealt = counts.select("bins", "label", "n", F.posexplode("tested").alias("split", "test")).repartition(repeats, "split")
    return dealt.groupBy("split").applyInPandas(judge, "trees int, train double, test double").groupBy("trees").agg(
        F.avg("train").alias("train_accuracy"), F.avg("test").alias("test_accuracy"))


def ensemble_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of up to 69 bagged trees in predicting tickets, over 20 splits."""
    train, test = ticket_data(spark, data_dir)
    return sweep_ensemble_sizes(train.unionByName(test), FEATURES, 69, 20)
