"""Feature scaling fitted on training rows and applied to any rows.

Fitted parameters are small (two numbers per column), so they are gathered
once into a plain dataclass that can be stored, reused and inverted.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType


@dataclass
class MinMaxParams:
    lo: dict[str, float | None]
    hi: dict[str, float | None]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "MinMaxParams":
        return cls(**json.loads(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Keep the bounds in a new folder, for load()."""
        spark.createDataFrame([(self.to_json(),)], "params string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "MinMaxParams":
        return cls.from_json(spark.read.text(path).first()[0])

    def scale(self, col: str, source: Column | None = None) -> Column:
        x = (source if source is not None else F.col(col)).cast("double")
        lo, hi = self.lo[col], self.hi[col]
        if lo is None or hi is None:
            return F.lit(None).cast("double")
        if hi == lo:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(lo)) / F.lit(hi - lo)

    def inverse(self, col: str, source: Column) -> Column:
        lo, hi = self.lo[col], self.hi[col]
        if lo is None or hi is None:
            return F.lit(None).cast("double")
        return source.cast("double") * F.lit(hi - lo) + F.lit(lo)


def fit_minmax(train: DataFrame, cols: Sequence[str]) -> MinMaxParams:
    row = train.agg(*[F.min(F.col(c).cast("double")).alias(f"lo_{c}") for c in cols],
                    *[F.max(F.col(c).cast("double")).alias(f"hi_{c}") for c in cols]).first()
    return MinMaxParams({c: row[f"lo_{c}"] for c in cols}, {c: row[f"hi_{c}"] for c in cols})


@dataclass
class StandardParams:
    mean: dict[str, float | None]
    std: dict[str, float | None]

    def scale(self, col: str, source: Column | None = None) -> Column:
        x = (source if source is not None else F.col(col)).cast("double")
        m, s = self.mean[col], self.std[col]
        if m is None:
            return F.lit(None).cast("double")
        if not s:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(m)) / F.lit(s)


def fit_standard(train: DataFrame, cols: Sequence[str]) -> StandardParams:
    """Mean and population standard deviation (divide by n) per column."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                    *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    return StandardParams({c: row[f"m_{c}"] for c in cols}, {c: row[f"s_{c}"] for c in cols})


@F.arrow_udf(ArrayType(DoubleType()))
def scale_pixels(images: pa.Array) -> pa.Array:
    """The pixels of grey images, which are one byte each, scaled from 0..255 to -1..1. NULL stays NULL."""
    scaled = (np.arange(256) / 255 - 0.5) / 0.5
    return pa.array([None if x is None else scaled[np.frombuffer(x, np.uint8)] for x in images.to_pylist()], pa.list_(pa.float64()))
