"""Batch scoring with a caller-supplied model through Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def score_batches(df: DataFrame, vec_col: str, make_predict_fn: Callable[[], Callable[[np.ndarray], np.ndarray]],
                  return_type: str, dims: int, batch_size: int = 4096, out: str = "prediction") -> DataFrame:
    """Apply ``make_predict_fn()`` (called once per Python worker) to every row.

    The model is loaded once per worker and fed NumPy batches of
    ``batch_size`` rows; this is MLlib's ``predict_batch_udf``.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql import types as T

    rtype = {"int": T.IntegerType(), "double": T.DoubleType(), "float": T.FloatType(),
             "long": T.LongType()}[return_type]
    udf = predict_batch_udf(make_predict_fn, return_type=rtype, batch_size=batch_size,
                            input_tensor_shapes=[[dims]])
    return df.withColumn(out, udf(F.col(vec_col).cast("array<float>")))
