"""Row expectations in three modes: drop violating rows, fail the load, or warn.

Violation counts come back as a one-row DataFrame, computed when the caller
asks for it (for example once per micro-batch, next to the write).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def violates(cond: Column) -> Column:
    """A row violates an expectation when the condition is not TRUE (NULL violates)."""
    return ~F.coalesce(cond, F.lit(False))


def expect_unless(cond: Column, exempt: Column) -> Column:
    """The condition, waived where ``exempt`` is TRUE (e.g. delete rows of a change feed)."""
    return cond | F.coalesce(exempt, F.lit(False))


def violation_count(df: DataFrame, name: str, cond: Column) -> DataFrame:
    return df.agg(F.lit(name).alias("expectation"), F.count_if(violates(cond)).alias("violations"))


def expect_drop(df: DataFrame, name: str, cond: Column) -> tuple[DataFrame, DataFrame]:
    """Rows that meet the expectation, and the count of those dropped."""
    return df.where(~violates(cond)), violation_count(df, name, cond)


def expect_warn(df: DataFrame, name: str, cond: Column) -> tuple[DataFrame, DataFrame]:
    """All rows, and the count of those that violate the expectation."""
    return df, violation_count(df, name, cond)


class ExpectationFailed(RuntimeError):
    pass


def expect_fail(df: DataFrame, name: str, cond: Column) -> DataFrame:
    """Raise before anything is written when any row violates ``cond``."""
    bad = df.where(violates(cond)).limit(1).count()
    if bad:
        raise ExpectationFailed(f"expectation {name} failed")
    return df
