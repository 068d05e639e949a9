"""Curation jobs and data-quality reports over the raw telecom feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.quality import (active_rules, check_key, combined_predicate, flag_rows,
                                      offending_values, route_by_pair, rules_for)
from quarry.plans import curation
from quarry.plans.feeds import ALARM, DEVICE, FEEDS, MODEM, OUTAGE, FeedSpec
from quarry.functions.numbers import percent_half_up
from quarry.functions.timestamps import cast_timestamp
from quarry.session import new_area
from quarry.sources.lake import Lake
from quarry.sources.raw import read_raw


def load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active rules of every dataset (rules_from_csv over the rule table)."""
    return active_rules(read_raw(spark, data_dir, "dq_rule"))


def rules_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_rules(spark, data_dir).select("dataset_name", "seq", "column_name", "condition")


def _pct(bad, total):
    return percent_half_up(bad, total)


def quality_by_supplier(spark: SparkSession, data_dir: str, both_only: bool = True) -> DataFrame:
    """Good and bad alarm counts per supplier and the share failing.

    One scan and one aggregation; the partial aggregate runs map-side, so a
    supplier holding most rows does not overload one reducer. With
    ``both_only`` suppliers lacking either kind of row are dropped.
    """
    rules = rules_for(load_rules(spark, data_dir), "alarm")
    good = combined_predicate(rules)
    raw = read_raw(spark, data_dir, "alarm_raw")
    out = (raw.groupBy("name_sub_supplier")
           .agg(F.count_if(good).alias("good"), F.count_if(~good).alias("bad"))
           .withColumn("total", F.col("good") + F.col("bad")))
    if both_only:
        out = out.where((F.col("good") > 0) & (F.col("bad") > 0))
    return out.select("name_sub_supplier", "good", "bad", "total",
                      _pct(F.col("bad"), F.col("total")).alias("pct_bad"))


def flag_alarm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = rules_for(load_rules(spark, data_dir), "alarm")
    raw = read_raw(spark, data_dir, "alarm_raw").select("id_alarm", "batch_id", "tipo_notif", "date_time_notif")
    return flag_rows(raw, rules).select("id_alarm", "batch_id", "tipo_notif", "date_time_notif",
                                        "good_flag", "failed_rules")


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset: raw rows, claimed good and bad rows, their sum, percent bad."""
    rules = load_rules(spark, data_dir)
    parts = []
    for spec in (ALARM, OUTAGE, MODEM, DEVICE):
        ok = combined_predicate(rules_for(rules, spec.dataset))
        claimed = F.col("wm_flag").isin(*curation.NEW_FLAGS)
        parts.append(read_raw(spark, data_dir, spec.raw_table).agg(
            F.lit(spec.dataset).alias("dataset"),
            F.count(F.lit(1)).alias("raw_rows"),
            F.count_if(claimed & ok).alias("good"),
            F.count_if(claimed & ~ok).alias("bad")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    total = F.col("good") + F.col("bad")
    return out.select("dataset", "raw_rows", "good", "bad", total.alias("total"),
                      _pct(F.col("bad"), total).alias("pct_bad"))


def daily_reject_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, load day and rule: rows landed that day and rows failing the rule.

    Each rule becomes one conditional count in a single aggregation per feed
    (then unpivoted), so a feed is scanned once whatever its number of rules.
    """
    rules = load_rules(spark, data_dir)
    parts = []
    for spec in (ALARM, OUTAGE, MODEM, DEVICE):
        feed_rules = rules_for(rules, spec.dataset)
        if not feed_rules:
            continue
        aggs = [F.count_if(~r.passes()).alias(f"f{r.seq}") for r in feed_rules]
        daily = (read_raw(spark, data_dir, spec.raw_table)
                 .groupBy(F.to_date("loaded_at").alias("day"))
                 .agg(F.count(F.lit(1)).alias("rows"), *aggs))
        stacked = F.inline(F.array(*[
            F.struct(F.lit(r.seq).alias("seq"), F.lit(r.name).alias("rule"), F.col(f"f{r.seq}").alias("failures"))
            for r in feed_rules]))
        parts.append(daily.select(F.lit(spec.dataset).alias("dataset"), "day", "rows", stacked))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("dataset", "day", F.col("seq").cast("int"), "rule", "rows", "failures")


def route_devices_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft accept and reject predicates of the device feed, applied side by side."""
    pattern = "^[0-9]{2}:[0-9]{2}:[A-Z][0-9]:[0-9]{2}:[0-9]{2}:[0-9][A-Z]$"
    c = F.col
    accept = (c("lineid").rlike(pattern) & c("mac").rlike(pattern) & c("stationtype").rlike(r"[^\d.-]")
              & (c("latencyaverage") < 10) & (c("throughputactiveaverage") < 550000))
    reject = (~c("lineid").rlike(pattern) | ~c("mac").rlike(pattern) | c("stationtype").rlike(r"\d")
              | (c("latencyaverage") > 10) | (c("throughputactiveaverage") > 550000))
    return route_by_pair(read_raw(spark, data_dir, "device_raw"), accept, reject)


def check_alarm_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_key(read_raw(spark, data_dir, "alarm_raw"), ["id_alarm"])


MODEM_DATE_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}"


def offending_modem_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw(spark, data_dir, "modem_raw")
    return offending_values(raw, F.col("metrics_date").rlike(MODEM_DATE_SHAPE), "metrics_date", cast_timestamp)


def alarm_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw load batch with its time range and progress counts."""
    flag = F.col("wm_flag")
    return (read_raw(spark, data_dir, "alarm_raw").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
        F.count_if(flag == "N").alias("new_rows"), F.count_if(flag == "NT").alias("claimed_rows"),
        F.count_if(flag == "Y").alias("done_rows")))


# ------------------------------------------------------------ curation jobs

def run_curation(spark: SparkSession, data_dir: str, spec: FeedSpec, lake: Lake | None = None,
                 replay: bool = False) -> tuple[Lake, curation.CurationRun]:
    lake = lake or Lake(spark, new_area(spark, f"curate-{spec.dataset}"))
    rules = rules_for(load_rules(spark, data_dir), spec.dataset)
    raw = read_raw(spark, data_dir, spec.raw_table)
    if replay:
        result = curation.replay(spark, raw, rules, spec, lake)
    else:
        result = curation.curate(spark, raw, rules, spec, lake)
    return lake, result


def _curated_output(spark: SparkSession, data_dir: str, spec: FeedSpec, replay: bool = False) -> DataFrame:
    lake, _ = run_curation(spark, data_dir, spec, replay=replay)
    return curation.curated_and_rejected(lake, spec)


def curate_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    return _curated_output(spark, data_dir, ALARM)


def curate_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _curated_output(spark, data_dir, OUTAGE)


def curate_modems(spark: SparkSession, data_dir: str) -> DataFrame:
    return _curated_output(spark, data_dir, MODEM)


def curate_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return _curated_output(spark, data_dir, DEVICE)


def replay_alarm_curation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate once normally, then replay: empty the outputs and take every raw row."""
    lake, _ = run_curation(spark, data_dir, ALARM)
    run_curation(spark, data_dir, ALARM, lake=lake, replay=True)
    return curation.curated_and_rejected(lake, ALARM)


__all__ = ["FEEDS"]


# ------------------------------------------------------ reference SQL (DuckDB)
# Independent statements of what the reports above return, over the raw tables
# registered as views under their own names. Tests compare both.

_ALARM_OK = ("coalesce(length(tipo_notif) = 1, false) AND "
             "coalesce(try_cast(date_time_notif AS TIMESTAMP) IS NOT NULL, false)")
_OUTAGE_OK = ("coalesce(regexp_matches(observation, '[^0-9.-]'), false) AND coalesce(observation <> '', false)")
_MODEM_OK = ("coalesce(mac_addr <> '', false) AND "
             "coalesce(regexp_matches(metrics_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}'), false)")
_DEVICE_OK = ("coalesce(regexp_full_match(mac, '[0-9]{2}:[0-9]{2}:[A-Z][0-9]:[0-9]{2}:[0-9]{2}:[0-9][A-Z]'), false) AND "
              "coalesce(NOT regexp_full_match(stationtype, '[0-9]+'), false) AND coalesce(latencyaverage < 10, false)")

QUALITY_BY_SUPPLIER_SQL = f"""
WITH f AS (SELECT name_sub_supplier, {_ALARM_OK} AS ok FROM alarm_raw)
SELECT name_sub_supplier, count_if(ok) AS good, count_if(NOT ok) AS bad, count(*) AS total,
       CAST((20000 * count_if(NOT ok) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS pct_bad
FROM f GROUP BY name_sub_supplier
HAVING count_if(ok) > 0 AND count_if(NOT ok) > 0
"""

FLAG_ALARM_ROWS_SQL = """
SELECT id_alarm, batch_id, tipo_notif, date_time_notif,
       CASE WHEN coalesce(length(tipo_notif) = 1, false)
             AND coalesce(try_cast(date_time_notif AS TIMESTAMP) IS NOT NULL, false) THEN 1 ELSE 0 END AS good_flag,
       list_filter([CASE WHEN NOT coalesce(length(tipo_notif) = 1, false) THEN 'TIPO_NOTIF' END,
                    CASE WHEN NOT coalesce(try_cast(date_time_notif AS TIMESTAMP) IS NOT NULL, false)
                         THEN 'DATE_TIME_NOTIF' END], lambda x: x IS NOT NULL) AS failed_rules
FROM alarm_raw
"""

QUALITY_SCORECARD_SQL = f"""
WITH s AS (
  SELECT 'alarm' AS dataset, count(*) AS raw_rows,
         count_if(wm_flag IN ('N','NT') AND {_ALARM_OK}) AS good,
         count_if(wm_flag IN ('N','NT') AND NOT ({_ALARM_OK})) AS bad FROM alarm_raw
  UNION ALL
  SELECT 'breakdown', count(*), count_if(wm_flag IN ('N','NT') AND {_OUTAGE_OK}),
         count_if(wm_flag IN ('N','NT') AND NOT ({_OUTAGE_OK})) FROM outage_raw
  UNION ALL
  SELECT 'cablemodem', count(*), count_if(wm_flag IN ('N','NT') AND {_MODEM_OK}),
         count_if(wm_flag IN ('N','NT') AND NOT ({_MODEM_OK})) FROM modem_raw
  UNION ALL
  SELECT 'inhome', count(*), count_if(wm_flag IN ('N','NT') AND {_DEVICE_OK}),
         count_if(wm_flag IN ('N','NT') AND NOT ({_DEVICE_OK})) FROM device_raw)
SELECT dataset, raw_rows, good, bad, good + bad AS total,
       CASE WHEN good + bad > 0
            THEN CAST((20000 * bad + good + bad) // (2 * (good + bad)) AS DOUBLE) / 100 END AS pct_bad
FROM s
"""

DAILY_REJECT_TREND_SQL = """
WITH r AS (
  SELECT 'alarm' AS dataset, CAST(loaded_at AS DATE) AS day,
         [NOT coalesce(length(tipo_notif) = 1, false),
          NOT coalesce(try_cast(date_time_notif AS TIMESTAMP) IS NOT NULL, false)] AS fails,
         ['TIPO_NOTIF', 'DATE_TIME_NOTIF'] AS names FROM alarm_raw
  UNION ALL
  SELECT 'breakdown', CAST(loaded_at AS DATE),
         [NOT coalesce(regexp_matches(observation, '[^0-9.-]'), false), NOT coalesce(observation <> '', false)],
         ['OBSERVATION', 'OBSERVATION'] FROM outage_raw
  UNION ALL
  SELECT 'cablemodem', CAST(loaded_at AS DATE),
         [NOT coalesce(mac_addr <> '', false),
          NOT coalesce(regexp_matches(metrics_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}'), false)],
         ['MAC_ADDR', 'METRICS_DATE'] FROM modem_raw
  UNION ALL
  SELECT 'inhome', CAST(loaded_at AS DATE),
         [NOT coalesce(regexp_full_match(mac, '[0-9]{2}:[0-9]{2}:[A-Z][0-9]:[0-9]{2}:[0-9]{2}:[0-9][A-Z]'), false),
          NOT coalesce(NOT regexp_full_match(stationtype, '[0-9]+'), false),
          NOT coalesce(latencyaverage < 10, false)],
         ['MAC', 'STATIONTYPE', 'LATENCYAVERAGE'] FROM device_raw),
e AS (SELECT dataset, day, CAST(s.i AS INTEGER) AS seq, names[s.i] AS rule, fails[s.i] AS failed
      FROM r, (SELECT unnest(range(1, 4)) AS i) s WHERE s.i <= len(fails))
SELECT dataset, day, seq, rule, count(*) AS rows, count_if(failed) AS failures
FROM e GROUP BY dataset, day, seq, rule
"""

ROUTE_DEVICES_BY_PAIR_SQL = """
WITH p AS (SELECT '^[0-9]{2}:[0-9]{2}:[A-Z][0-9]:[0-9]{2}:[0-9]{2}:[0-9][A-Z]$' AS pat)
SELECT coalesce(regexp_matches(lineid, pat) AND regexp_matches(mac, pat)
                AND regexp_matches(stationtype, '[^0-9.-]') AND latencyaverage < 10
                AND throughputactiveaverage < 550000, false) AS accepted,
       coalesce(NOT regexp_matches(lineid, pat) OR NOT regexp_matches(mac, pat)
                OR regexp_matches(stationtype, '[0-9]') OR latencyaverage > 10
                OR throughputactiveaverage > 550000, false) AS rejected,
       count(*) AS rows
FROM device_raw, p GROUP BY ALL
"""

CHECK_ALARM_KEY_SQL = """
WITH k AS (SELECT id_alarm, sum(copies) AS rows, count(*) AS distinct_rows FROM
        (SELECT *, count(*) AS copies FROM alarm_raw GROUP BY ALL) GROUP BY id_alarm)
SELECT id_alarm, CASE WHEN id_alarm IS NULL THEN 'null' ELSE 'duplicate' END AS reason,
       CAST(rows AS BIGINT) AS rows, distinct_rows
FROM k WHERE id_alarm IS NULL OR rows > 1
"""

OFFENDING_MODEM_DATES_SQL = """
SELECT metrics_date, count(*) AS rows,
       CASE WHEN regexp_matches(metrics_date, '^[0-9]{4}-') THEN try_cast(metrics_date AS TIMESTAMP) END AS parsed
FROM modem_raw
WHERE NOT coalesce(regexp_matches(metrics_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}'), false)
GROUP BY metrics_date
"""

ALARM_LOAD_HISTORY_SQL = """
SELECT batch_id, count(*) AS rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count_if(wm_flag = 'N') AS new_rows, count_if(wm_flag = 'NT') AS claimed_rows,
       count_if(wm_flag = 'Y') AS done_rows
FROM alarm_raw GROUP BY batch_id
"""


# ------------------------------------------------------- follow-up jobs

def alarm_fixes() -> dict:
    """Replacement values the repair job gives every open alarm reject."""
    return {"date_time_notif": F.lit("2024-02-25 13:59:59").cast("timestamp"), "tipo_notif": F.lit("H")}

_ALARM_BODY = list(ALARM.columns)


def repair_alarm_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.plans.rejects import repair_rejects
    lake, _ = run_curation(spark, data_dir, ALARM)
    added = repair_rejects(lake, ALARM, alarm_fixes())
    return added.select(*_ALARM_BODY, "dq_status", "crtd_by")


def resolve_resent_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.plans.rejects import resolve_resent
    lake, _ = run_curation(spark, data_dir, ALARM)
    out = resolve_resent(lake, ALARM, "id_alarm", curation.now_utc())
    return out.select("id_alarm", "tipo_notif", "dq_status")


def reopen_alarm_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.plans.rejects import reopen_rejects, repair_rejects
    lake, _ = run_curation(spark, data_dir, ALARM)
    repair_rejects(lake, ALARM, alarm_fixes())
    out = reopen_rejects(lake, ALARM)
    return out.select("id_alarm", "tipo_notif", "date_time_notif", "dq_status")


def curate_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.plans import topology
    lake = Lake(spark, new_area(spark, "curate-topology"))
    drops = read_raw(spark, data_dir, "topology_drop")
    topology.load_topology(lake, drops, curation.now_utc())
    return lake.read(topology.TARGET).select(*topology.OUT_COLUMNS)


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts per layer and dataset after one curation run of every feed.

    The counts are appended to a count-history table; the rows of this run are
    returned.
    """
    from quarry.plans import topology
    lake = Lake(spark, new_area(spark, "layer-counts"))
    for spec in (ALARM, OUTAGE, MODEM, DEVICE):
        run_curation(spark, data_dir, spec, lake=lake)
    drops = read_raw(spark, data_dir, "topology_drop")
    topology.load_topology(lake, drops, curation.now_utc())
    target = lake.read(topology.TARGET)

    def count(name):
        return lake.read(name).count() if lake.exists(name) else 0

    raw = {s.dataset: read_raw(spark, data_dir, s.raw_table).count() for s in (ALARM, OUTAGE, MODEM, DEVICE)}
    raw["topology"] = drops.count()
    cur = {s.dataset: count(s.curated) for s in (ALARM, OUTAGE, MODEM, DEVICE)}
    cur["topology"] = target.where("side = 'curated'").count()
    rej = {s.dataset: count(s.rejects) for s in (ALARM, OUTAGE, MODEM, DEVICE)}
    rej["topology"] = target.where("side = 'rejected'").count()
    at = curation.now_utc()
    names = ["alarm", "breakdown", "cablemodem", "inhome", "topology"]
    rows = [(layer, *[int(d[n]) for n in names], at) for layer, d in
            (("raw", raw), ("curated", cur), ("rejected", rej))]
    schema = "layer string, alarm bigint, breakdown bigint, cablemodem bigint, inhome bigint, topology bigint, counted_at timestamp"
    out = spark.createDataFrame(rows, schema)
    lake.append(out, "layer_count_history")
    return lake.read("layer_count_history")


def rules_from_json_report(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """Typed JSON rules next to the rule-table rules they restate, per dataset and column.

    The JSON document (the named one of ``rule_document``, by default its first) is
    loaded into named predicates. For every column with active rules, the
    rows failing any rule-table rule and the rows failing any typed rule are
    counted on the same raw feed in one pass; equal counts show the two rule
    forms mean the same.
    """
    from quarry.operators.quality import rules_from_json
    documents = read_raw(spark, data_dir, "rule_document").orderBy("file_name")
    text = (documents.where(F.col("file_name") == file_name) if file_name else documents).first()["body"]
    table_rules = load_rules(spark, data_dir)
    parts = []
    for spec in (ALARM, OUTAGE, MODEM, DEVICE):
        sql_rules = rules_for(table_rules, spec.dataset)
        typed = rules_from_json(text, spec.dataset)
        columns = sorted({r.name.upper() for r in sql_rules} | {r.name.upper() for r in typed})
        if not columns:
            continue
        aggs, rows = [], []
        for i, col in enumerate(columns):
            s_ok = combined_predicate([r for r in sql_rules if r.name.upper() == col])
            t_rules = [r for r in typed if r.name.upper() == col]
            t_ok = combined_predicate(t_rules)
            aggs += [F.count_if(~s_ok).alias(f"s{i}"), F.count_if(~t_ok).alias(f"t{i}")]
            rows.append(F.struct(F.lit(spec.dataset).alias("dataset"), F.lit(col).alias("column_name"),
                                 F.lit(",".join(r.condition for r in t_rules)).alias("typed_rules"),
                                 F.col(f"s{i}").alias("sql_failures"), F.col(f"t{i}").alias("typed_failures")))
        raw = read_raw(spark, data_dir, spec.raw_table)
        parts.append(raw.agg(*aggs).select(F.inline(F.array(*rows))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
