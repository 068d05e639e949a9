"""Parquet tables under one root folder, addressed by name.

A small stand-in for a catalog: each table is a folder of Parquet files,
optionally partitioned. Writes that must be repeatable replace whole
partitions (dynamic partition overwrite), so a rerun of a job over the same
input rewrites the same partitions instead of appending twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """True when the table folder holds data files or partition folders."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path(name))
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            return False
        return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        if not self.exists(name):
            if schema is None:
                raise FileNotFoundError(self.path(name))
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(self.path(name))

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        w = df.write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    def replace_partitions(self, df: DataFrame, name: str, partition_by: Sequence[str], among: DataFrame | None = None) -> None:
        """Overwrite only the partitions present in ``df``.

        ``among`` lists partitions by the one column of ``partition_by``; those of them that the
        table has but ``df`` has no rows of are emptied.
        """
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))
        if among is not None and self.exists(name):
            (key,) = partition_by
            table = self.read(name)
            stale = table.select(key).distinct().join(among, key, "left_semi").join(df.select(key).distinct(), key, "left_anti")
            for (value,) in stale.collect():
                empty = self.spark.createDataFrame([], table.drop(key).schema)
                empty.write.mode("overwrite").parquet(f"{self.path(name)}/{key}={value}")

    def truncate(self, name: str, schema: StructType) -> None:
        """Leave the table empty with the given schema."""
        self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(self.path(name))


def update_partitions(lake: Lake, df: DataFrame, name: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions of a table that ``df`` has rows of, even when ``df`` reads that same table.

    The new rows are first checkpointed to the shared checkpoint folder, which
    cuts the lineage back to the files about to be replaced. Other partitions stay.
    Rows of a partition are brought together first, so that the number of files
    grows with the partitions and not with partitions times tasks.
    """
    from quarry.session import checkpoint
    lake.replace_partitions(checkpoint(df.hint("rebalance", *partition_by)), name, partition_by)
