"""Readers for the landed raw tables (one Parquet dataset per table)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import table_path


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``data_dir``; filters and projections push down.

    Zone-less Parquet timestamps are exposed as session (UTC) timestamps. With
    ``spark.sql.parquet.inferTimestampNTZ.enabled=false`` (set by
    :func:`quarry.session.get_session`) the scan already yields them and
    filters on them push down; otherwise they are cast here.
    """
    # Raw feeds carry zone-less UTC times; dates and epoch conversions assume a UTC session.
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.read.parquet(table_path(data_dir, name))
    if not any(isinstance(f.dataType, T.TimestampNTZType) for f in df.schema.fields):
        return df
    return df.select(*[F.col(f.name).cast("timestamp").alias(f.name) if isinstance(f.dataType, T.TimestampNTZType)
                       else F.col(f.name) for f in df.schema.fields])


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a table or temporary view registered in the session catalog."""
    return spark.table(name)


def write_days(df: DataFrame, path: str, landed: str) -> None:
    """Add rows to a landing area with one folder for each day of the timestamp ``landed``: year=/month=/day=."""
    day = {part: getattr(F, function)(landed) for part, function in (("year", "year"), ("month", "month"), ("day", "dayofmonth"))}
    df.withColumns(day).repartition(*day).write.mode("append").partitionBy(*day).parquet(path)


def read_days(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """The rows of such an area from ``first`` to ``last``, both included, with the day of their folder as ``landed_on``.

    Only the folders of these days are listed and opened. Days without a folder give no rows.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = folder(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    days = (first + dt.timedelta(days=k) for k in range((last - first).days + 1))
    wanted = [p for d in days if files.exists(folder(p := f"{path}/year={d.year}/month={d.month}/day={d.day}"))]
    found = spark.read.option("basePath", path).parquet(*(wanted or [path]))
    rows = found if wanted else found.where(F.lit(False))
    return rows.select(F.make_date("year", "month", "day").alias("landed_on"), "*").drop("year", "month", "day")
