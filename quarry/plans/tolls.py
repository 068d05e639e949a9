"""Toll-road feeds: archives consolidated by line position, and parsed messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timestamps import reformat_ctime
from quarry.session import checkpoint, new_area
from quarry.sources.files import fixed_width_fields, write_delimited
from quarry.sources.raw import read_raw

MEMBERS = {"csv": "vehicle-data.csv", "tsv": "tollplaza-data.tsv", "fixed": "payment-data.txt"}
PAYMENT_SPANS = {"payment_code": (58, 62), "vehicle_code": (63, 71)}
OUT = ["archive", "line_no", "rowid", "time", "vehicle_number", "vehicle_type", "axles", "plaza_id",
       "plaza_code", "payment_code", "vehicle_code"]


def consolidate(lines: DataFrame) -> DataFrame:
    """Pair the nth lines of each archive's three members and extract nine fields.

    One aggregation keyed by (archive, line_no) gathers the three members'
    lines side by side (a member lacking the line gives NULLs), instead of two
    outer joins.
    """
    def member_line(kind: str) -> Column:
        return F.max(F.when(F.col("member") == MEMBERS[kind], F.col("line"))).alias(kind)

    side = lines.groupBy("archive", "line_no").agg(*[member_line(k) for k in MEMBERS])
    csv = F.split(F.col("csv"), ",")
    tsv = F.split(F.col("tsv"), "\t")
    return side.select(
        "archive", "line_no",
        F.get(csv, 0).try_cast("bigint").alias("rowid"), F.get(csv, 1).alias("time"),
        F.get(csv, 2).try_cast("bigint").alias("vehicle_number"), F.upper(F.get(csv, 3)).alias("vehicle_type"),
        F.get(tsv, 4).try_cast("int").alias("axles"), F.get(tsv, 5).try_cast("int").alias("plaza_id"),
        F.get(tsv, 6).alias("plaza_code"), *fixed_width_fields(F.col("fixed"), PAYMENT_SPANS))


def consolidate_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the archive lines and keep the result as a comma-delimited file."""
    out = checkpoint(consolidate(read_raw(spark, data_dir, "toll_file_line")).select(*OUT))
    write_delimited(out.drop("archive", "line_no"), f"{new_area(spark, 'toll-consolidated')}/csv")
    return out


def parse_messages(messages: DataFrame) -> DataFrame:
    """Split 'ctime,vehicle_id,vehicle_type,plaza_id' messages; ``ok`` marks well-formed ones."""
    text = F.make_valid_utf8(F.col("value").cast("string"))
    parts = F.split(F.try_validate_utf8(F.col("value").cast("string")), ",")
    passed = reformat_ctime(F.get(parts, 0))
    vid = F.get(parts, 1).try_cast("bigint")
    plaza = F.get(parts, 3).try_cast("int")
    ok = (F.size(parts) == 4) & passed.isNotNull() & vid.isNotNull() & plaza.isNotNull() & F.get(parts, 2).isNotNull()
    return messages.select("topic", "partition", "offset", text.alias("text"), passed.alias("passed_at"),
                           vid.alias("vehicle_id"), F.get(parts, 2).alias("vehicle_type"),
                           plaza.alias("plaza_id"), F.coalesce(ok, F.lit(False)).alias("ok"))




CONSOLIDATE_TOLLS_SQL = """
WITH g AS (
  SELECT archive, line_no,
         string_split(max(CASE WHEN member = 'vehicle-data.csv' THEN line END), ',') AS c,
         string_split(max(CASE WHEN member = 'tollplaza-data.tsv' THEN line END), chr(9)) AS t,
         max(CASE WHEN member = 'payment-data.txt' THEN line END) AS x
  FROM toll_file_line GROUP BY archive, line_no)
SELECT archive, line_no, try_cast(c[1] AS BIGINT) AS rowid, c[2] AS time, try_cast(c[3] AS BIGINT) AS vehicle_number,
       upper(c[4]) AS vehicle_type, try_cast(t[5] AS INTEGER) AS axles, try_cast(t[6] AS INTEGER) AS plaza_id,
       t[7] AS plaza_code, trim(substr(x, 58, 5)) AS payment_code, trim(substr(x, 63, 9)) AS vehicle_code
FROM g
"""
