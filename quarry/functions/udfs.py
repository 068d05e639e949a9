"""Functions callable from SQL text (and so from rule conditions)."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from quarry.functions.hashing import seeded_hash


def register_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """A temporary SQL function defined by a SQL expression (runs inside the JVM, no Python)."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def fill_timestamps(id_col: Column | str, lo: str, hi: str, seed=42, fmt: str = "yyyy-MM-dd'T'HH:mm:ss") -> Column:
    """A reproducible random timestamp in [lo, hi) per row, drawn evenly from the seeded hash, as text."""
    lo_s = F.unix_timestamp(F.lit(lo))
    hi_s = F.unix_timestamp(F.lit(hi))
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    offset = F.pmod(seeded_hash(seed, col), hi_s - lo_s)
    return F.date_format(F.timestamp_seconds(lo_s + offset), fmt)
