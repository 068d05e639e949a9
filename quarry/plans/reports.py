"""Reports and feature tables over the raw feeds: profiles, distributions,
latest readings, scaling, encodings, job runs and storage maintenance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timestamps import FEED_FORMATS, parse_timestamp
from quarry.operators import profile
from quarry.operators.position import with_position
from quarry.operators.relational import latest_per_key, top_k_with_ties, value_counts
from quarry.operators.scaling import MinMaxParams, fit_minmax, fit_standard
from quarry.session import new_area
from quarry.sources.lake import Lake
from quarry.sources.raw import read_raw

TRAIN_CUTOFF = dt.datetime(2024, 4, 1)
# Technologies reported as columns of the monthly alarm cross table.
TECHNOLOGIES = ("GPON", "DOCSIS", "VDSL2", "FTTH", "HFC", "FWA")
DEVICE_METRICS = ("latencyaverage", "rssi", "throughputactiveaverage")
MODEM_READINGS = ("ccer_dn", "cer_dn", "rx_power_dn", "snr_dn")


def profile_alarm_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(read_raw(spark, data_dir, "alarm_raw"))


def describe_modem_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(read_raw(spark, data_dir, "modem_raw"), MODEM_READINGS)


def gravity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_counts(read_raw(spark, data_dir, "alarm_raw"), "gravity", "alarms", "share")


def snr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(read_raw(spark, data_dir, "modem_raw"), "snr_dn", 10, by=["hub"])


def alarm_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir, "alarm_raw")
    month = F.trunc(F.to_date(parse_timestamp(F.col("date_time"), FEED_FORMATS[:1])), "month")
    dated = raw.select(month.alias("month"), "technology_name").where(F.col("month").isNotNull())
    out = profile.crosstab(dated, "month", "technology_name", TECHNOLOGIES)
    return out.select("month", *[F.col(t).cast("bigint") for t in TECHNOLOGIES])


def device_metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(read_raw(spark, data_dir, "device_raw"), DEVICE_METRICS)


def latest_modem_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir, "modem_raw")
    timed = raw.select("hub", "mac_addr", "downstream_name",
                       parse_timestamp(F.col("metrics_date"), FEED_FORMATS[:2]).alias("reading_time"),
                       "ccer_dn", "cer_dn", "rx_power_dn", "snr_dn").where(F.col("reading_time").isNotNull())
    return latest_per_key(timed, ["hub", "mac_addr", "downstream_name"], "reading_time")


def top_alarm_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = read_raw(spark, data_dir, "alarm_raw").groupBy("cod_local").agg(F.count(F.lit(1)).alias("alarms"))
    return top_k_with_ties(counts, "alarms", 10)


def alarms_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarms per in-home device by MAC; unmatched alarms form one NULL group.

    Alarms are counted per MAC before the join, so a flapping gateway that
    raises a large share of all alarms becomes one pre-aggregated row instead
    of a hot join key.
    """
    per_mac = read_raw(spark, data_dir, "alarm_raw").groupBy("mac_id").agg(F.count(F.lit(1)).alias("n"))
    devices = read_raw(spark, data_dir, "device_raw").select("deviceid", "mac").distinct()
    joined = per_mac.join(devices, per_mac["mac_id"] == devices["mac"], "left")
    return joined.groupBy("deviceid", "mac").agg(F.sum("n").cast("bigint").alias("no_of_alarm"))


def latest_job_run(spark: SparkSession, data_dir: str, job: str = "alarm_curation_job",
                   lake: Lake | None = None) -> DataFrame:
    """Latest-ending run(s) of one job, ties kept, appended to a job-audit table."""
    runs = read_raw(spark, data_dir, "job_run").where(F.col("job_name") == job)
    flat = runs.select(
        "job_id", "run_id", F.timestamp_millis("start_time").alias("job_start_time"),
        F.timestamp_millis("end_time").alias("job_end_time"), "job_name",
        F.col("state.life_cycle_state").alias("job_status1"), F.col("state.result_state").alias("job_status2"),
        "end_time")
    ended = flat.where(F.col("end_time").isNotNull())
    latest = latest_per_key(ended, ["job_name"], "end_time").drop("end_time")
    lake = lake or Lake(spark, new_area(spark, "job-audit"))
    lake.append(latest, "job_audit")
    return lake.read("job_audit")


def encode_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technology names to 0-based indexes in code-point order and one-hot vectors."""
    classes = read_raw(spark, data_dir, "alarm_raw").select("technology_name").where(
        F.col("technology_name").isNotNull()).distinct()
    indexed = with_position(classes, "idx", order=["technology_name"], start=0)
    k = classes.count()
    one_hot = F.transform(F.sequence(F.lit(0), F.lit(max(k - 1, 0))),
                          lambda i: F.when(i == F.col("idx"), 1).otherwise(0))
    return indexed.select("technology_name", F.col("idx").cast("int"), one_hot.alias("one_hot"))


def scale_modems(raw: DataFrame, store: str) -> DataFrame:
    """Scale readings to the range of the training rows, which is kept in the new folder ``store``."""
    p = fit_minmax(raw.where(F.col("loaded_at") < F.lit(TRAIN_CUTOFF)), ["rx_power_dn", "snr_dn"])
    p.save(raw.sparkSession, store)
    return raw.select("hub", "mac_addr", "downstream_name", "metrics_date",
                      p.scale("rx_power_dn").alias("rx_scaled"), p.scale("snr_dn").alias("snr_scaled"))


def minmax_scale_modems(spark: SparkSession, data_dir: str) -> DataFrame:
    return scale_modems(read_raw(spark, data_dir, "modem_raw"), new_area(spark, "modem-scale"))


def inverse_scale_modems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled readings in their original units again, by the stored range."""
    store = new_area(spark, "modem-scale")
    scaled = scale_modems(read_raw(spark, data_dir, "modem_raw"), store)
    p = MinMaxParams.load(spark, store)
    return scaled.select("hub", "mac_addr", "downstream_name", "metrics_date",
                         p.inverse("rx_power_dn", F.col("rx_scaled")).alias("rx_power_dn"),
                         p.inverse("snr_dn", F.col("snr_scaled")).alias("snr_dn"))


def standard_scale_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir, "device_raw")
    p = fit_standard(raw.where(F.col("loaded_at") < F.lit(TRAIN_CUTOFF)), DEVICE_METRICS)
    return raw.select("deviceid", "mac", "loaded_at", p.scale("latencyaverage").alias("latency_z"),
                      p.scale("rssi").alias("rssi_z"), p.scale("throughputactiveaverage").alias("throughput_z"))


def compact_table(df: DataFrame, dest: str, partition_by: str, rows_per_file: int = 1_000_000) -> DataFrame:
    """Rewrite rows into fewer, larger files under a new location, then read it.

    ``rebalance`` lets adaptive execution size the write tasks (splitting a
    partition value that holds many rows) while keeping each value's rows in
    its own folder; ``maxRecordsPerFile`` caps the file size.
    """
    (df.hint("rebalance", partition_by).write.mode("errorifexists")
     .option("maxRecordsPerFile", rows_per_file).partitionBy(partition_by).parquet(dest))
    # The values of a partition column come back from folder names, with a type that is guessed.
    return df.sparkSession.read.parquet(dest).select(*(F.col(f.name).cast(f.dataType) for f in df.schema))


def compact_alarm_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir, "alarm_raw")
    return compact_table(raw, new_area(spark, "alarm-raw-compacted"), "batch_id")


def file_manifest(spark: SparkSession, data_dir: str, table: str = "alarm_raw") -> DataFrame:
    """Data files behind a table with their size and row count."""
    df = read_raw(spark, data_dir, table)
    return (df.select(F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("bytes"))
            .groupBy("file_path", "bytes").agg(F.count(F.lit(1)).alias("rows")))


# ------------------------------------------------------ reference SQL (DuckDB)

GRAVITY_SHARES_SQL = """
SELECT gravity, count(*) AS alarms, count(*) / sum(count(*)) OVER () AS share
FROM alarm_raw WHERE gravity IS NOT NULL GROUP BY gravity
"""

SNR_HISTOGRAM_SQL = """
WITH b AS (SELECT min(CAST(snr_dn AS DOUBLE)) AS lo, max(CAST(snr_dn AS DOUBLE)) AS hi FROM modem_raw),
v AS (SELECT hub, CAST(snr_dn AS DOUBLE) AS x, lo, hi, (hi - lo) / 10 AS w FROM modem_raw, b WHERE snr_dn IS NOT NULL),
k AS (SELECT hub, CAST(least(floor((x - lo) / w) + 1, 10) AS INTEGER) AS bin, lo, w FROM v)
SELECT hub, bin, lo + (bin - 1) * w AS lower, lo + bin * w AS upper, count(*) AS rows
FROM k GROUP BY hub, bin, lo, w
"""

ALARM_CROSSTAB_SQL = """
WITH d AS (SELECT CAST(date_trunc('month', try_strptime(date_time, '%Y-%m-%d %H:%M:%S')) AS DATE) AS month,
                  technology_name FROM alarm_raw)
SELECT month, count_if(technology_name = 'GPON') AS GPON, count_if(technology_name = 'DOCSIS') AS DOCSIS,
       count_if(technology_name = 'VDSL2') AS VDSL2, count_if(technology_name = 'FTTH') AS FTTH,
       count_if(technology_name = 'HFC') AS HFC, count_if(technology_name = 'FWA') AS FWA
FROM d WHERE month IS NOT NULL AND technology_name IN ('GPON', 'DOCSIS', 'VDSL2', 'FTTH', 'HFC', 'FWA')
GROUP BY month
"""

DEVICE_METRIC_CORRELATION_SQL = """
WITH m AS (SELECT CAST(latencyaverage AS DOUBLE) AS latencyaverage, CAST(rssi AS DOUBLE) AS rssi,
                  CAST(throughputactiveaverage AS DOUBLE) AS throughputactiveaverage FROM device_raw),
p AS (SELECT unnest(['latencyaverage','latencyaverage','latencyaverage','rssi','rssi','rssi',
                     'throughputactiveaverage','throughputactiveaverage','throughputactiveaverage']) AS col_a,
             unnest(['latencyaverage','rssi','throughputactiveaverage','latencyaverage','rssi',
                     'throughputactiveaverage','latencyaverage','rssi','throughputactiveaverage']) AS col_b)
SELECT col_a, col_b,
  CASE col_a || '|' || col_b
    WHEN 'latencyaverage|latencyaverage' THEN (SELECT corr(latencyaverage, latencyaverage) FROM m)
    WHEN 'latencyaverage|rssi' THEN (SELECT corr(latencyaverage, rssi) FROM m)
    WHEN 'latencyaverage|throughputactiveaverage' THEN (SELECT corr(latencyaverage, throughputactiveaverage) FROM m)
    WHEN 'rssi|latencyaverage' THEN (SELECT corr(rssi, latencyaverage) FROM m)
    WHEN 'rssi|rssi' THEN (SELECT corr(rssi, rssi) FROM m)
    WHEN 'rssi|throughputactiveaverage' THEN (SELECT corr(rssi, throughputactiveaverage) FROM m)
    WHEN 'throughputactiveaverage|latencyaverage' THEN (SELECT corr(throughputactiveaverage, latencyaverage) FROM m)
    WHEN 'throughputactiveaverage|rssi' THEN (SELECT corr(throughputactiveaverage, rssi) FROM m)
    ELSE (SELECT corr(throughputactiveaverage, throughputactiveaverage) FROM m) END AS corr
FROM p
"""

LATEST_MODEM_READING_SQL = """
WITH t AS (SELECT hub, mac_addr, downstream_name,
                  coalesce(try_strptime(metrics_date, '%Y-%m-%d %H:%M:%S'),
                           try_strptime(metrics_date, '%Y/%m/%d %H:%M')) AS reading_time,
                  ccer_dn, cer_dn, rx_power_dn, snr_dn FROM modem_raw),
r AS (SELECT *, max(reading_time) OVER (PARTITION BY hub, mac_addr, downstream_name) AS best
      FROM t WHERE reading_time IS NOT NULL)
SELECT hub, mac_addr, downstream_name, reading_time, ccer_dn, cer_dn, rx_power_dn, snr_dn
FROM r WHERE reading_time = best
"""

TOP_ALARM_SITES_SQL = """
WITH c AS (SELECT cod_local, count(*) AS alarms FROM alarm_raw GROUP BY cod_local),
r AS (SELECT cod_local, alarms, CAST(rank() OVER (ORDER BY alarms DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""

ALARMS_PER_DEVICE_SQL = """
WITH d AS (SELECT DISTINCT deviceid, mac FROM device_raw)
SELECT d.deviceid, d.mac, count(*) AS no_of_alarm
FROM alarm_raw a LEFT JOIN d ON a.mac_id = d.mac
GROUP BY d.deviceid, d.mac
"""

LATEST_JOB_RUN_SQL = """
WITH j AS (SELECT * FROM job_run WHERE job_name = 'alarm_curation_job')
SELECT job_id, run_id, make_timestamp(start_time * 1000) AS job_start_time,
       make_timestamp(end_time * 1000) AS job_end_time, job_name,
       state.life_cycle_state AS job_status1, state.result_state AS job_status2
FROM j WHERE end_time = (SELECT max(end_time) FROM j)
"""

ENCODE_TECHNOLOGY_SQL = """
WITH c AS (SELECT DISTINCT technology_name FROM alarm_raw WHERE technology_name IS NOT NULL),
i AS (SELECT technology_name, CAST(row_number() OVER (ORDER BY technology_name COLLATE "binary") - 1 AS INTEGER) AS idx,
             count(*) OVER () AS k FROM c)
SELECT technology_name, idx, list_transform(range(k), lambda j: CASE WHEN j = idx THEN 1 ELSE 0 END)::INTEGER[] AS one_hot
FROM i
"""

MINMAX_SCALE_MODEMS_SQL = """
WITH b AS (SELECT min(CAST(rx_power_dn AS DOUBLE)) AS rlo, max(CAST(rx_power_dn AS DOUBLE)) AS rhi,
                  min(CAST(snr_dn AS DOUBLE)) AS slo, max(CAST(snr_dn AS DOUBLE)) AS shi
           FROM modem_raw WHERE loaded_at < TIMESTAMP '2024-04-01 00:00:00')
SELECT hub, mac_addr, downstream_name, metrics_date,
       CASE WHEN rhi = rlo THEN CASE WHEN rx_power_dn IS NOT NULL THEN 0.0 END
            ELSE (CAST(rx_power_dn AS DOUBLE) - rlo) / (rhi - rlo) END AS rx_scaled,
       CASE WHEN shi = slo THEN CASE WHEN snr_dn IS NOT NULL THEN 0.0 END
            ELSE (CAST(snr_dn AS DOUBLE) - slo) / (shi - slo) END AS snr_scaled
FROM modem_raw, b
"""

INVERSE_SCALE_MODEMS_SQL = """
SELECT hub, mac_addr, downstream_name, metrics_date, CAST(rx_power_dn AS DOUBLE) AS rx_power_dn,
       CAST(snr_dn AS DOUBLE) AS snr_dn
FROM modem_raw
"""

STANDARD_SCALE_DEVICES_SQL = """
WITH s AS (SELECT avg(CAST(latencyaverage AS DOUBLE)) AS lm, stddev_pop(CAST(latencyaverage AS DOUBLE)) AS ls,
                  avg(CAST(rssi AS DOUBLE)) AS rm, stddev_pop(CAST(rssi AS DOUBLE)) AS rs,
                  avg(CAST(throughputactiveaverage AS DOUBLE)) AS tm,
                  stddev_pop(CAST(throughputactiveaverage AS DOUBLE)) AS ts
           FROM device_raw WHERE loaded_at < TIMESTAMP '2024-04-01 00:00:00')
SELECT deviceid, mac, loaded_at,
       CASE WHEN ls = 0 THEN CASE WHEN latencyaverage IS NOT NULL THEN 0.0 END ELSE (latencyaverage - lm) / ls END,
       CASE WHEN rs = 0 THEN CASE WHEN rssi IS NOT NULL THEN 0.0 END ELSE (rssi - rm) / rs END,
       CASE WHEN ts = 0 THEN CASE WHEN throughputactiveaverage IS NOT NULL THEN 0.0 END
            ELSE (throughputactiveaverage - tm) / ts END
FROM device_raw, s
"""

PROFILE_ALARM_COLUMNS_SQL = """
SELECT column_name, data_type, rows, non_null, rows - non_null AS nulls, distinct_values FROM (
  SELECT unnest(['wm_flag','id_alarm','date_time_notif','date_time','name_sub_supplier','gravity','tipo_notif',
                 'cod_local','technology_name','ins_sub_sup','object','desc_alm','id_notif','mac_id','batch_id',
                 'loaded_at']) AS column_name,
         unnest(['string','bigint','string','string','string','string','string','string','string','bigint',
                 'string','string','bigint','string','bigint','timestamp']) AS data_type,
         count(*) AS rows,
         unnest([count(wm_flag), count(id_alarm), count(date_time_notif), count(date_time),
                 count(name_sub_supplier), count(gravity), count(tipo_notif), count(cod_local),
                 count(technology_name), count(ins_sub_sup), count(object), count(desc_alm), count(id_notif),
                 count(mac_id), count(batch_id), count(loaded_at)]) AS non_null,
         unnest([count(DISTINCT wm_flag), count(DISTINCT id_alarm), count(DISTINCT date_time_notif),
                 count(DISTINCT date_time), count(DISTINCT name_sub_supplier), count(DISTINCT gravity),
                 count(DISTINCT tipo_notif), count(DISTINCT cod_local), count(DISTINCT technology_name),
                 count(DISTINCT ins_sub_sup), count(DISTINCT object), count(DISTINCT desc_alm),
                 count(DISTINCT id_notif), count(DISTINCT mac_id), count(DISTINCT batch_id),
                 count(DISTINCT loaded_at)]) AS distinct_values
  FROM alarm_raw)
"""

DESCRIBE_MODEM_READINGS_SQL = """
WITH v AS (SELECT unnest(['ccer_dn','cer_dn','rx_power_dn','snr_dn']) AS column_name,
                  unnest([CAST(ccer_dn AS DOUBLE), CAST(cer_dn AS DOUBLE), CAST(rx_power_dn AS DOUBLE),
                          CAST(snr_dn AS DOUBLE)]) AS x FROM modem_raw)
SELECT column_name, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM v GROUP BY column_name
"""

COMPACT_ALARM_RAW_SQL = "SELECT * FROM alarm_raw"
