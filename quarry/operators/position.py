"""Consecutive row positions without a single global window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task. Here, as in ``zipWithIndex``, one job counts the rows of each partition
(one number per partition reaches the driver), and a second pass numbers each
partition's rows from the total of the partitions before it. Only the small
table of offsets is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint

_PID = "__pos_pid"
_MID = "__pos_mid"


def with_position(df: DataFrame, col: str = "position", order: Sequence[Column | str] | None = None,
                  start: int = 1) -> DataFrame:
    """Add ``col`` numbering rows ``start, start+1, ...``.

    With ``order`` the numbering follows it (range partitioning, then a sort
    inside each partition); make the order total so ties are numbered
    deterministically. Without it, rows keep their physical order.

    The rows are checkpointed before they are numbered. Both passes read the same
    partitions then; those of a shuffle can differ from one run of a plan to the next.
    """
    if order:
        parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        df = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    df = checkpoint(df)
    tagged = df.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())
    counts = sorted((r[0], r[1]) for r in tagged.groupBy(_PID).agg(F.count(F.lit(1))).collect())
    offsets, total = [], 0
    for pid, n in counts:
        offsets.append((pid, total))
        total += n
    spark = df.sparkSession
    table = spark.createDataFrame(offsets or [(0, 0)], f"{_PID} int, __pos_off long")
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return (tagged.join(F.broadcast(table), _PID)
            .withColumn(col, F.lit(start) + F.col("__pos_off") + local)
            .drop(_PID, _MID, "__pos_off"))
