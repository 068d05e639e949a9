"""Pages and holdouts of sorted tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.position import with_position


def slice_rows(df: DataFrame, order: Sequence[Column | str], skip: int, take: int) -> DataFrame:
    """Rows ``skip + 1`` to ``skip + take`` of ``df`` in ``order``, with their ``position`` in it.

    Only the rows up to the end of the page are gathered and numbered. For pages far
    down a large table, number it once with with_position() and filter by position.
    """
    head = df.orderBy(*order).limit(skip + take)
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return numbered.where(F.col("position") > skip)


def split_ordered(df: DataFrame, order: Sequence[Column | str], train: int = 4, of: int = 5) -> DataFrame:
    """Add ``position`` and ``split``: of each ``of`` rows the first ``train`` are 'train', the rest 'test'.

    The table is cut once, not row by row: no training row comes after a test row.
    """
    cut = train * df.count() // of
    return with_position(df, "position", order=order).withColumn(
        "split", F.when(F.col("position") <= cut, "train").otherwise("test"))
