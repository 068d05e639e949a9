"""Incidents behind the raw alarms and outages. Rows that are delivered again change nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timestamps import parse_timestamp
from quarry.sources.raw import read_raw

#: From the worst to the mildest.
GRAVITIES = ("CRITICAL", "MAJOR", "MINOR", "WARNING", "CLEARED")


def alarm_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms that share a ticket, as one incident with its time span, spread and worst gravity."""
    alarms = read_raw(spark, data_dir, "alarm_raw").where(F.col("id_notif").isNotNull())
    scale = F.array(*map(F.lit, GRAVITIES))
    gravity = F.upper(F.regexp_replace("gravity", r"^\s+|\s+$", ""))
    rows = alarms.select("id_notif", "id_alarm", "cod_local", F.lower("mac_id").alias("gateway"),
                         parse_timestamp("date_time").alias("at"), F.nullif(F.array_position(scale, gravity), F.lit(0)).alias("rank"))
    return rows.groupBy("id_notif").agg(
        F.count_distinct("id_alarm").alias("alarms"), F.min("at").alias("first_at"), F.max("at").alias("last_at"),
        F.count_distinct("cod_local").alias("sites"), F.count_distinct("gateway").alias("gateways"),
        F.get(scale, F.min("rank").cast("int") - 1).alias("worst_gravity"))


def outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages, affected lines and mean minutes until confirmation, by access area and month."""
    outages = read_raw(spark, data_dir, "outage_raw").where(F.col("id_breakdown").isNotNull()).groupBy("id_breakdown").agg(
        F.min("cod_ac").alias("cod_ac"), F.min(parse_timestamp("date_creation")).alias("created"),
        F.min(parse_timestamp("date_confirmation")).alias("confirmed"), F.max("total_lr").alias("lines"))
    minutes = (F.unix_micros("confirmed") - F.unix_micros("created")) / 60e6
    return outages.groupBy("cod_ac", F.trunc("created", "month").alias("month")).agg(
        F.count("*").alias("outages"), F.sum(F.coalesce("lines", F.lit(0))).alias("lines_affected"),
        F.avg(minutes).alias("minutes_to_confirm"))


# ------------------------------------------------------ reference SQL (DuckDB)

ALARM_INCIDENTS_SQL = r"""
WITH ranked AS (
  SELECT *, try_strptime(date_time, '%Y-%m-%d %H:%M:%S') AS raised,
         CASE upper(regexp_replace(gravity, '^\s+|\s+$', '', 'g')) WHEN 'CRITICAL' THEN 1 WHEN 'MAJOR' THEN 2
           WHEN 'MINOR' THEN 3 WHEN 'WARNING' THEN 4 WHEN 'CLEARED' THEN 5 END AS rank
  FROM alarm_raw WHERE id_notif IS NOT NULL)
SELECT id_notif, count(DISTINCT id_alarm) AS alarms, min(raised) AS first_at, max(raised) AS last_at,
       count(DISTINCT cod_local) AS sites, count(DISTINCT lower(mac_id)) AS gateways,
       ['CRITICAL', 'MAJOR', 'MINOR', 'WARNING', 'CLEARED'][min(rank)] AS worst_gravity
FROM ranked GROUP BY id_notif
"""

OUTAGE_IMPACT_SQL = """
WITH outages AS (
  SELECT min(cod_ac) AS cod_ac, min(try_strptime(date_creation, '%Y-%m-%d %H:%M:%S')) AS created,
         min(try_strptime(date_confirmation, '%Y-%m-%d %H:%M:%S')) AS confirmed, max(total_lr) AS lines
  FROM outage_raw WHERE id_breakdown IS NOT NULL GROUP BY id_breakdown)
SELECT cod_ac, CAST(date_trunc('month', created) AS DATE) AS month, count(*) AS outages,
       CAST(sum(coalesce(lines, 0)) AS BIGINT) AS lines_affected,
       avg((epoch_us(confirmed) - epoch_us(created)) / 60e6) AS minutes_to_confirm
FROM outages GROUP BY ALL
"""
