"""Subscriber-line table maintained from its change feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import history as h
from quarry.session import new_area
from quarry.sources.lake import Lake
from quarry.sources.raw import read_raw

LINE_COLUMNS = ("line_id", "deviceid", "metrics_date", "address", "city", "state", "zip_code", "email",
                "commit_version")
AS_OF = dt.datetime(2024, 3, 1)
ROLLBACK_TO = dt.datetime(2024, 2, 1)
RETENTION = dt.timedelta(hours=1)


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "line_change")


def lines_at(changes: DataFrame, at: dt.datetime | None) -> DataFrame:
    return h.as_of(changes, "line_id", "commit_version", at).select(*LINE_COLUMNS)


def lines_as_of(spark: SparkSession, data_dir: str, at: dt.datetime = AS_OF) -> DataFrame:
    return lines_at(_changes(spark, data_dir), at)


def upsert_lines(spark: SparkSession, data_dir: str, cutoff: dt.datetime = AS_OF) -> DataFrame:
    """Apply the changes loaded after ``cutoff`` to the line table as of ``cutoff``."""
    changes = _changes(spark, data_dir)
    target = lines_at(changes, cutoff)
    later = changes.where(F.col("loaded_at") > F.lit(cutoff))
    source = h.latest_change(later, "line_id", "commit_version").select(*LINE_COLUMNS, "operation")
    out = h.upsert(target, source, "line_id", "commit_version").select(*LINE_COLUMNS)
    lake = Lake(spark, new_area(spark, "lines"))
    lake.overwrite(out, "line_silver")
    return lake.read("line_silver")


def rollback_lines(spark: SparkSession, data_dir: str, to: dt.datetime = ROLLBACK_TO) -> DataFrame:
    """Change rows bringing the current line table back to its state at ``to``."""
    changes = _changes(spark, data_dir)
    out = h.rollback(lines_at(changes, None), lines_at(changes, to), "line_id")
    out = out.select("line_id", "operation", *[
        F.when(F.col("operation") == "DELETE", F.lit(None)).otherwise(F.col(c)).alias(c)
        for c in LINE_COLUMNS[1:]])
    lake = Lake(spark, new_area(spark, "line-rollback"))
    lake.append(out, "line_change_history")
    return lake.read("line_change_history")


def expire_line_history(spark: SparkSession, data_dir: str, retention: dt.timedelta = RETENTION) -> DataFrame:
    changes = _changes(spark, data_dir)
    latest = changes.agg(F.max("loaded_at")).first()[0]
    if latest is None:
        return changes
    kept = h.expire(changes, "line_id", "commit_version", latest - retention)
    lake = Lake(spark, new_area(spark, "line-history"))
    lake.overwrite(kept.select(*changes.columns), "line_change")
    return lake.read("line_change")


LINES_AS_OF_SQL = """
WITH v AS (SELECT * FROM line_change WHERE loaded_at <= TIMESTAMP '2024-03-01 00:00:00'),
l AS (SELECT *, max(commit_version) OVER (PARTITION BY line_id) AS top FROM v)
SELECT DISTINCT line_id, deviceid, metrics_date, address, city, state, zip_code, email, commit_version
FROM l WHERE commit_version = top AND upper(operation) <> 'DELETE'
"""

UPSERT_LINES_SQL = """
WITH l AS (SELECT *, max(commit_version) OVER (PARTITION BY line_id) AS top FROM line_change)
SELECT DISTINCT line_id, deviceid, metrics_date, address, city, state, zip_code, email, commit_version
FROM l WHERE commit_version = top AND upper(operation) <> 'DELETE'
"""

ROLLBACK_LINES_SQL = """
WITH cur AS (
  SELECT DISTINCT line_id, deviceid, metrics_date, address, city, state, zip_code, email, commit_version FROM
    (SELECT *, max(commit_version) OVER (PARTITION BY line_id) AS top FROM line_change)
  WHERE commit_version = top AND upper(operation) <> 'DELETE'),
ear AS (
  SELECT DISTINCT line_id, deviceid, metrics_date, address, city, state, zip_code, email, commit_version FROM
    (SELECT *, max(commit_version) OVER (PARTITION BY line_id) AS top FROM line_change
     WHERE loaded_at <= TIMESTAMP '2024-02-01 00:00:00')
  WHERE commit_version = top AND upper(operation) <> 'DELETE')
SELECT coalesce(e.line_id, c.line_id) AS line_id,
       CASE WHEN c.line_id IS NULL THEN 'INSERT' WHEN e.line_id IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS operation,
       e.deviceid, e.metrics_date, e.address, e.city, e.state, e.zip_code, e.email, e.commit_version
FROM ear e FULL OUTER JOIN cur c ON e.line_id = c.line_id
WHERE e.line_id IS NULL OR c.line_id IS NULL
   OR e.deviceid IS DISTINCT FROM c.deviceid OR e.metrics_date IS DISTINCT FROM c.metrics_date
   OR e.address IS DISTINCT FROM c.address OR e.city IS DISTINCT FROM c.city OR e.state IS DISTINCT FROM c.state
   OR e.zip_code IS DISTINCT FROM c.zip_code OR e.email IS DISTINCT FROM c.email
   OR e.commit_version IS DISTINCT FROM c.commit_version
"""

EXPIRE_LINE_HISTORY_SQL = """
WITH c AS (SELECT max(loaded_at) - INTERVAL 1 HOUR AS cutoff FROM line_change)
SELECT operation, line_id, deviceid, metrics_date, address, city, state, zip_code, email, commit_version, loaded_at
FROM line_change x, c
WHERE NOT EXISTS (SELECT 1 FROM line_change y WHERE y.line_id = x.line_id AND y.commit_version > x.commit_version
                  AND y.loaded_at < c.cutoff)
"""
