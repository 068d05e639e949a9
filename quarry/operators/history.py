"""Table history kept as ordinary change rows.

Each change row carries its key, a version that orders changes of one key,
its load time and an operation. From such a history we derive the state as
of any load time, apply changes (upsert), compute rollback changes and expire
superseded versions. Every step is an aggregation per key (combined
map-side) or a join on the key; no per-key window gathers a hot key's rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_delete(op: str = "operation") -> Column:
    return F.upper(F.col(op)) == F.lit("DELETE")


def latest_change(history: DataFrame, key: str, version: str) -> DataFrame:
    """Per key, the change with the largest version (all columns)."""
    cols = [c for c in history.columns if c != key]
    picked = history.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("__row"))
    return picked.select(key, *[F.col(f"__row.{c}").alias(c) for c in cols])


def as_of(history: DataFrame, key: str, version: str, at: dt.datetime | None = None,
          loaded: str = "loaded_at", op: str = "operation") -> DataFrame:
    """State at load time ``at`` (all loads when None): latest change per key, deletes removed."""
    visible = history if at is None else history.where(F.col(loaded) <= F.lit(at))
    return latest_change(visible, key, version).where(~is_delete(op))


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    dup = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dup:
        raise ValueError(f"source holds a key of {list(keys)} more than once")


def upsert(target: DataFrame, source: DataFrame, key: str, version: str, op: str = "operation") -> DataFrame:
    """Apply source changes: newer ones replace or insert, newer deletes remove.

    A full outer join with a match marker, so source NULLs overwrite target
    values (a ``coalesce`` would lose them).
    """
    assert_unique(source, [key])
    cols = [c for c in target.columns if c != key]
    t = target.select(key, *[F.col(c).alias(f"t_{c}") for c in cols], F.lit(True).alias("__t"))
    s = source.select(key, *[F.col(c).alias(f"s_{c}") for c in cols], F.col(op).alias("__op"),
                      F.lit(True).alias("__s"))
    j = t.join(s, key, "full_outer")
    applies = F.col("__s") & (F.col("__t").isNull() | (F.col(f"s_{version}") > F.col(f"t_{version}")))
    applies = F.coalesce(applies, F.lit(False))
    keep = ~(applies & F.coalesce(F.upper(F.col("__op")) == "DELETE", F.lit(False))) & (applies | F.col("__t").isNotNull())
    return j.where(keep).select(key, *[F.when(applies, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c)
                                       for c in cols])


def rollback(current: DataFrame, earlier: DataFrame, key: str, op: str = "operation") -> DataFrame:
    """Change rows that turn ``current`` back into ``earlier``."""
    cols = [c for c in earlier.columns if c != key]
    e = earlier.select(key, *[F.col(c).alias(f"e_{c}") for c in cols], F.lit(True).alias("__e"))
    c_ = current.select(key, *[F.col(c).alias(f"c_{c}") for c in cols], F.lit(True).alias("__c"))
    j = e.join(c_, key, "full_outer")
    same = None
    for c in cols:
        eq = F.col(f"e_{c}").eqNullSafe(F.col(f"c_{c}"))
        same = eq if same is None else same & eq
    both = F.col("__e").isNotNull() & F.col("__c").isNotNull()
    differs = ~both | ~same
    operation = (F.when(F.col("__c").isNull(), F.lit("INSERT"))
                 .when(F.col("__e").isNull(), F.lit("DELETE")).otherwise(F.lit("UPDATE")))
    return j.where(differs).select(key, operation.alias(op), *[F.col(f"e_{c}").alias(c) for c in cols])


def expire(history: DataFrame, key: str, version: str, cutoff: Column | dt.datetime,
           loaded: str = "loaded_at") -> DataFrame:
    """Drop versions superseded by a version loaded before ``cutoff``.

    A row is expired when its key has a larger version loaded before the
    cutoff, i.e. when its version is below the largest such version.
    """
    cut = cutoff if isinstance(cutoff, Column) else F.lit(cutoff)
    superseding = history.groupBy(key).agg(
        F.max(F.when(F.col(loaded) < cut, F.col(version))).alias("__sup"))
    j = history.join(superseding, key, "left")
    return j.where(F.col("__sup").isNull() | ~(F.col(version) < F.col("__sup"))).drop("__sup")
