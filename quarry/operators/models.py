"""Model fitting helpers on MLlib: feature assembly, scaling, prediction
columns, tree introspection. Training is distributed; no training rows are
collected to the driver.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scaled_pipeline(cols: Sequence[str], estimator, scale: bool = True) -> Pipeline:
    """Assemble ``cols`` into a vector, standardise with training statistics, then fit."""
    stages = [VectorAssembler(inputCols=list(cols), outputCol="raw_features", handleInvalid="error")]
    if scale:
        stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True))
        estimator = estimator.setFeaturesCol("features")
    else:
        estimator = estimator.setFeaturesCol("raw_features")
    return Pipeline(stages=[*stages, estimator])


def positive_probability(col: str = "probability") -> Column:
    return vector_to_array(F.col(col))[1]


def margin(col: str = "rawPrediction") -> Column:
    return vector_to_array(F.col(col))[1]


def c_to_reg(c: float, n: int) -> float:
    """MLlib ``regParam`` matching an L2 penalty with inverse strength C on n rows."""
    return 1.0 / (c * max(n, 1))


_SPLIT = re.compile(r"^\s*If \(feature (\d+) (<=|>|in|not in) (.+)\)\s*$")
_ELSE = re.compile(r"^\s*Else \(feature (\d+) (<=|>|in|not in) (.+)\)\s*$")
_LEAF = re.compile(r"^\s*Predict: (.+)$")


def tree_leaf_rules(debug: str, names: Sequence[str]) -> list[str]:
    """Rules (path conditions) of every leaf, in the order MLlib numbers leaves.

    Parses ``toDebugString``: leaves appear in pre-order, which is the order
    of the ``leafCol`` indexes.
    """
    rules, path = [], []
    for line in debug.splitlines():
        m = _SPLIT.match(line) or _ELSE.match(line)
        if m:
            depth = (len(line) - len(line.lstrip())) // 1
            while path and path[-1][0] >= depth:
                path.pop()
            feat, op, val = int(m.group(1)), m.group(2), m.group(3)
            path.append((depth, f"{names[feat]} {op} {val}"))
            continue
        if _LEAF.match(line):
            rules.append(" AND ".join(p[1] for p in path) or "TRUE")
    return rules


def save_pipeline(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)
