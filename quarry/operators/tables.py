"""Table changes as DataFrame-to-DataFrame functions followed by ordinary writes.

No transaction log is needed: each change computes the new rows, and the
caller writes them (replacing partitions where the change must be repeatable).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.operators.relational import null_safe_on


def create_table(spark: SparkSession, name: str, schema: StructType | str, comment: str = "",
                 props: dict[str, str] | None = None, location: str | None = None) -> None:
    """Create an empty typed Parquet table in the session catalog if it is missing."""
    ddl = schema if isinstance(schema, str) else ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    props_sql = ", ".join(f"'{k}' = '{v}'" for k, v in (props or {}).items())
    sql = f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet"
    if comment:
        sql += " COMMENT '" + comment.replace("'", "''") + "'"
    if location:
        sql += f" LOCATION '{location}'"
    if props_sql:
        sql += f" TBLPROPERTIES ({props_sql})"
    spark.sql(sql)


def create_as(df: DataFrame, name: str, replace: bool = False) -> None:
    """Table from a query: skipped when present, or replaced."""
    df.write.mode("overwrite" if replace else "ignore").format("parquet").saveAsTable(name)


def clear_table(spark: SparkSession, name: str, drop: bool = False) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}" if drop else f"TRUNCATE TABLE {name}")


def insert_rows(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Rows aligned by column name (and cast) to the target schema, ready to append."""
    return df.to(target_schema)


def update_where(df: DataFrame, cond: Column, sets: dict[str, Column]) -> DataFrame:
    """Set columns on rows where ``cond`` is TRUE; a NULL condition changes nothing."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in sets.items()})


def merge_update(target: DataFrame, source: DataFrame, keys: Sequence[str], sets: dict[str, str]) -> DataFrame:
    """Update matched target rows only: ``sets`` maps a target column to a source column.

    The source is reduced to one row per key first, so a match never
    multiplies target rows.
    """
    src = source.select(*keys, *[F.col(s).alias(f"__src_{t}") for t, s in sets.items()]).dropDuplicates(list(keys))
    src = src.withColumn("__matched", F.lit(True))
    j = target.join(src, list(keys), "left")
    matched = F.coalesce(F.col("__matched"), F.lit(False))
    out = j.withColumns({t: F.when(matched, F.col(f"__src_{t}")).otherwise(F.col(t)) for t in sets})
    return out.select(*target.columns)


def merge_insert(target: DataFrame, source: DataFrame, keys: Sequence[str], cond: Column | None = None,
                 null_safe: bool = True) -> DataFrame:
    """Source rows (passing ``cond``) whose key is absent from the target; the caller appends them."""
    src = source.where(cond) if cond is not None else source
    t = target.select(*keys).distinct()
    if null_safe:
        return src.alias("s").join(t.alias("t"), null_safe_on(src.alias("s"), t.alias("t"), keys), "left_anti")
    return src.join(t, list(keys), "left_anti")


def assign_identity(df: DataFrame, col: str, start: int, order: Sequence[str] | None = None) -> DataFrame:
    """A surrogate key continuing from ``start`` (e.g. the target's maximum plus one)."""
    from quarry.operators.position import with_position
    return with_position(df, col, order=order, start=start)


def add_column(df: DataFrame, name: str, dtype: str) -> DataFrame:
    """A new column that is NULL in existing rows."""
    return df.withColumn(name, F.lit(None).cast(dtype))
