"""Tables that operators keep in the session's shared folder between two steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import new_area

#: A key counts as heavy when more than one row in so many has it, so there are fewer heavy keys than this.
HEAVY_KEYS = 1000
#: Rows that one task compares.
TASK_ROWS = 1_000_000


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared folder, and read from there.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = new_area(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Each of ``rows`` with the row of ``groups`` that has its ``key``.

    ``groups`` has one row for a key, and ``size`` says how many of the ``total`` rows
    have it. Heavy keys, of which there are fewer than HEAVY_KEYS, are broadcast, so
    that no task gets all rows of such a key; the others meet by a shuffle.
    """
    heavy = F.col(size) * HEAVY_KEYS > F.lit(total)
    few = F.broadcast(groups.filter(heavy))
    return rows.join(few, key).unionByName(
        rows.join(F.broadcast(groups.filter(heavy).select(key)), key, "left_anti").join(groups.filter(~heavy), key))


def meeting_units(rows: DataFrame, key: str, row: str, most: int, total: int) -> DataFrame:
    """``rows`` dealt into groups (column ``unit``) so that any two rows with the same ``key`` meet in one.

    Many keys share a unit of about TASK_ROWS of the ``total`` rows. A key with more than
    ``most`` rows is dealt by the column ``row`` into parts, each two of which meet in a unit of
    their own; its rows are repeated for that. ``rows`` is worked out twice.
    """
    spark = rows.sparkSession
    large = stored(rows.groupBy(key).agg(F.count("*").alias("n")).filter(F.col("n") > most)
                   .select(key, F.ceil(F.col("n") / most).cast("int").alias("parts")), "large-keys")
    units = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TASK_ROWS)
    own = F.pmod(F.xxhash64(row), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: k != F.col("own"))
    place = F.when(F.col("parts").isNull(), F.array(F.pmod(F.xxhash64(key), F.lit(units)))).otherwise(
        F.transform(others, lambda k: F.xxhash64(key, F.least(k, "own"), F.greatest(k, "own"))))
    return rows.join(large, key, "left").withColumn("own", own).withColumn("unit", F.explode(place)).drop("parts", "own")
