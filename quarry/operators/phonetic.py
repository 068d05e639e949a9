"""Joins on how names sound: NYSIIS keys computed once per distinct name."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_word(c: Column) -> Column:
    return F.get(F.split(F.trim(c), r"\s+"), 0)


def with_sound_key(df: DataFrame, name: str, out: str = "sound_key") -> DataFrame:
    """Add the NYSIIS key of ``name``; each distinct name is keyed once, then joined back."""
    from pyspark import cloudpickle

    import quarry.functions.phonetic as phonetic
    cloudpickle.register_pickle_by_value(phonetic)
    code = phonetic.nysiis

    @F.pandas_udf("string")
    def key_udf(s: pd.Series) -> pd.Series:
        return s.map(code)

    keys = df.select(name).where(F.col(name).isNotNull()).distinct().withColumn(out, key_udf(F.col(name)))
    return df.join(keys, name, "left")


def lookup_first(df: DataFrame, dim: DataFrame, key: str, value: str, order: list[Column], default: str,
                 out: str = "label") -> DataFrame:
    """The first matching dimension value per key (by ``order``), else ``default``; never multiplies rows."""
    first = dim.groupBy(key).agg(F.min_by(F.col(value), F.struct(*order)).alias(out))
    return df.join(first, key, "left").withColumn(out, F.coalesce(F.col(out), F.lit(default)))
