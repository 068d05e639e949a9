"""Relational building blocks: latest rows per key, top-k with ties, shares,
null-safe joins, positional zips, unions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition matching NULL to NULL on every key."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Rows whose ``order`` equals the largest of their key group, ties kept.

    The maximum per key is an aggregate (combined map-side), joined back with
    a NULL-safe key match. The aggregate holds one row per key, so the join
    never multiplies rows, and a key holding a large share of rows is split
    by adaptive skew handling instead of landing in one window task.
    """
    best = df.groupBy(*keys).agg(F.max(order).alias("__best"))
    left, right = df.alias("l"), best.alias("r")
    on = null_safe_on(left, right, keys) & (F.col(f"l.{order}") == F.col("r.__best"))
    return left.join(right, on, "left_semi")


def top_k_with_ties(df: DataFrame, value: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows with rank <= k, where rank = 1 + number of rows with a larger value.

    The k-th largest value is found with a distributed top-k (no global
    sort); only the rows at or above it, at most k plus ties, are ranked.
    """
    kth = df.select(value).where(F.col(value).isNotNull()).orderBy(F.col(value).desc()).limit(k)
    threshold = kth.agg(F.min(value)).scalar()
    head = df.where(F.col(value) >= threshold)
    return head.withColumn(rank_col, F.rank().over(Window.orderBy(F.col(value).desc())).cast("int"))


def value_counts(df: DataFrame, col: str, count_col: str = "rows", share_col: str = "share",
                 drop_null: bool = True) -> DataFrame:
    """Count of each value and its share of all counted rows."""
    src = df.where(F.col(col).isNotNull()) if drop_null else df
    counts = src.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    total = src.select(F.count(F.lit(1))).scalar()
    return counts.withColumn(share_col, F.col(count_col) / total)


def union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    return union_all(*dfs).distinct()


def append_evolving(old: DataFrame, new: DataFrame) -> DataFrame:
    """Align by column name; columns missing on either side become NULL."""
    return old.unionByName(new, allowMissingColumns=True)


def zip_by_position(frames: dict[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Pair the rows of several inputs by position keys (e.g. archive, line_no).

    Full outer joins on the position: an input lacking a position gives NULLs.
    """
    names = list(frames)
    out = frames[names[0]]
    for n in names[1:]:
        out = out.join(frames[n], list(keys), "full_outer")
    return out
