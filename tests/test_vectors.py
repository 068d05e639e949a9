import numpy as np
import pytest
from pyspark.sql import functions as F


def test_auc_over_many_distinct_scores(spark):
    import numpy as np
    from pyspark.sql import functions as F

    from quarry.operators.metrics import roc_auc
    rows = spark.range(200_000).select((F.rand(3) > 0.7).cast("int").alias("y"), F.rand(4).alias("r")).withColumn(
        "s", F.col("r") + 0.2 * F.col("y")).cache()
    y, s = (np.array(x) for x in zip(*rows.select("y", "s").collect()))
    rank = s.argsort().argsort()
    expected = (rank[y == 1].sum() - (y == 1).sum() * ((y == 1).sum() - 1) / 2) / ((y == 1).sum() * (y == 0).sum())
    assert abs(roc_auc(rows, "y", "s") - expected) < 1e-9


def test_correlation_with_a_constant_is_null(spark):
    from quarry.operators.profile import correlation_matrix
    rows = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (4.0, 5.0)], "a double, b double")
    assert {(r.col_a, r.col_b): r["corr"] for r in correlation_matrix(rows, ["a", "b"]).collect()}["a", "b"] is None
