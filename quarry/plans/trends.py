"""Alarm storms of sites, and the weekly errors of cable modems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.timestamps import FEED_FORMATS, parse_timestamp
from quarry.sources.raw import read_raw


def find_storms(alarms: DataFrame, gap_seconds: int = 900, least: int = 5) -> DataFrame:
    """Stretches of time in which one site raises alarm after alarm, at most ``gap_seconds`` apart.

    ``alarms`` has ``cod_local``, ``id_alarm`` and the timestamp ``at`` in whole seconds. Returns
    ``cod_local``, ``started_at``, ``ended_at`` and ``alarms``, the number of different alarms,
    which is ``least`` or more. Alarms of one site in the same slot of ``gap_seconds`` always share
    a stretch. So only slots are put in order, and no task needs all alarms of a busy site.
    """
    slot = F.floor(F.unix_timestamp("at") / gap_seconds).alias("slot")
    slots = alarms.groupBy("cod_local", slot).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    site = Window.partitionBy("cod_local").orderBy("slot")
    gap = F.unix_timestamp("first") - F.unix_timestamp(F.lag("last").over(site))
    begins = slots.withColumn("begins", F.when(F.coalesce(gap > gap_seconds, F.lit(True)), F.col("slot")))
    runs = begins.withColumn("run", F.max("begins").over(site)).select("cod_local", "slot", "run", "first", "last")
    spans = runs.groupBy("cod_local", "run").agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"))
    ids = alarms.select("cod_local", slot, "id_alarm").distinct().join(runs.select("cod_local", "slot", "run"), ["cod_local", "slot"])
    counts = ids.select("cod_local", "run", "id_alarm").distinct().groupBy("cod_local", "run").agg(F.count("*").alias("alarms"))
    return spans.join(counts.where(F.col("alarms") >= least), ["cod_local", "run"]).drop("run")


def alarm_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storms among all raw alarms that have an id, a site and a valid time."""
    at = parse_timestamp(F.col("date_time"), FEED_FORMATS[:1]).alias("at")
    alarms = read_raw(spark, data_dir, "alarm_raw").select("cod_local", "id_alarm", at)
    return find_storms(alarms.dropna())


ALARM_STORMS_SQL = """
WITH alarm AS (SELECT DISTINCT cod_local, id_alarm, moment FROM (
       SELECT cod_local, id_alarm, CASE WHEN length(date_time) = 19 THEN try_strptime(date_time, '%Y-%m-%d %H:%M:%S') END AS moment FROM alarm_raw)
     WHERE cod_local IS NOT NULL AND id_alarm IS NOT NULL AND moment IS NOT NULL),
begins AS (SELECT *, coalesce(moment - lag(moment) OVER site > INTERVAL 15 MINUTE, true) AS first FROM alarm WINDOW site AS (PARTITION BY cod_local ORDER BY moment)),
runs AS (SELECT *, count_if(first) OVER (PARTITION BY cod_local ORDER BY moment ROWS UNBOUNDED PRECEDING) AS run FROM begins)
SELECT cod_local, min(moment) AS started_at, max(moment) AS ended_at, count(DISTINCT id_alarm) AS alarms
FROM runs GROUP BY cod_local, run HAVING count(DISTINCT id_alarm) >= 5
"""


def weekly_errors(readings: DataFrame) -> DataFrame:
    """Share of uncorrectable codewords per modem and week, and that of the week before.

    ``readings`` has ``mac_addr``, ``at``, ``cer_dn`` and ``ccer_dn``. Returns ``mac_addr``,
    ``week`` (its Monday), ``error_share`` (NULL without codewords) and ``previous_share`` (NULL if
    the modem has no readings in the week exactly before). Readings are summed before any window.
    """
    bad, all_words = F.sum("cer_dn"), F.sum(F.col("cer_dn") + F.col("ccer_dn"))
    weeks = readings.groupBy("mac_addr", F.trunc("at", "week").alias("week")).agg((bad / F.nullif(all_words, F.lit(0))).alias("error_share"))
    before = Window.partitionBy("mac_addr").orderBy("week")
    follows = F.lag("week").over(before) == F.date_sub("week", 7)
    return weeks.withColumn("previous_share", F.when(follows, F.lag("error_share").over(before)))


def modem_error_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly errors of all modems. A reading that was delivered again counts once."""
    mac = F.upper(F.regexp_replace("mac_addr", r"^\s+|\s+$", "")).alias("mac_addr")
    at = parse_timestamp(F.col("metrics_date"), ["yyyy-MM-dd HH:mm:ss", "yyyy/MM/dd HH:mm"]).alias("at")
    readings = read_raw(spark, data_dir, "modem_raw").select(mac, "hub", "downstream_name", at, "cer_dn", "ccer_dn")
    return weekly_errors(readings.where("mac_addr <> '' AND at IS NOT NULL AND cer_dn IS NOT NULL AND ccer_dn IS NOT NULL").distinct())


MODEM_ERROR_TREND_SQL = """
WITH reading AS (SELECT DISTINCT upper(trim(mac_addr)) AS mac_addr, hub, downstream_name, cer_dn, ccer_dn,
       coalesce(CASE WHEN length(metrics_date) = 19 THEN try_strptime(metrics_date, '%Y-%m-%d %H:%M:%S') END,
                CASE WHEN length(metrics_date) = 16 THEN try_strptime(metrics_date, '%Y/%m/%d %H:%M') END) AS moment FROM modem_raw),
week AS (SELECT mac_addr, CAST(date_trunc('week', moment) AS DATE) AS week, sum(cer_dn) / nullif(sum(cer_dn + ccer_dn), 0) AS error_share
         FROM reading WHERE mac_addr <> '' AND moment IS NOT NULL AND cer_dn IS NOT NULL AND ccer_dn IS NOT NULL GROUP BY ALL)
SELECT now.mac_addr, now.week, now.error_share, before.error_share AS previous_share
FROM week AS now LEFT JOIN week AS before ON before.mac_addr = now.mac_addr AND before.week = now.week - 7
"""
