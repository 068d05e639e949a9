import datetime as dt

from pyspark.sql import functions as F

from quarry.operators.quality import active_rules, rules_for
from quarry.plans import curation, topology
from quarry.plans.feeds import ALARM, DEVICE, MODEM, OUTAGE
from quarry.session import new_area
from quarry.sources.lake import Lake
from tests.conftest import assert_same_rows

RULES = [
    ("alarm", "TIPO_NOTIF", "AND LEN(TIPO_NOTIF) = 1", "one character", "Enable"),
    ("alarm", "DATE_TIME_NOTIF", "AND CAST(DATE_TIME_NOTIF AS TIMESTAMP) IS NOT NULL", "valid time", "ENABLE"),
    ("alarm", "TIPO_NOTIF", "TIPO_NOTIF RLIKE '^[A-Z]$'", "draft", "disable "),
    ("breakdown", "OBSERVATION", "AND (OBSERVATION RLIKE '[^\\\\d.-]')", "text", "Enable"),
    ("breakdown", "OBSERVATION", "AND OBSERVATION != ''", "present", "Enable"),
    ("cablemodem", "MAC_ADDR", "AND MAC_ADDR != ''", "present", "Enable"),
    ("cablemodem", "METRICS_DATE",
     "AND (METRICS_DATE RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')", "shape", "Enable"),
    ("inhome", "MAC", "AND (MAC RLIKE '^[0-9]{2}:[0-9]{2}:[A-Z][0-9]:[0-9]{2}:[0-9]{2}:[0-9][A-Z]$')", "mac", "Enable"),
    ("inhome", "STATIONTYPE", "AND (STATIONTYPE NOT RLIKE '^[0-9]+$')", "type", "Enable"),
    ("inhome", "LATENCYAVERAGE", "AND (LATENCYAVERAGE < 10)", "latency", "enable"),
]


def _rules(spark, dataset):
    df = spark.createDataFrame(RULES, "dataset_name string, column_name string, condition string, "
                                      "rule_description string, dq_flag string")
    return rules_for(active_rules(df), dataset)


def _alarm_raw(spark, rows):
    schema = ("wm_flag string, id_alarm bigint, date_time_notif string, date_time string, name_sub_supplier string, "
              "gravity string, tipo_notif string, cod_local string, technology_name string, ins_sub_sup bigint, "
              "object string, desc_alm string, id_notif bigint, mac_id string, batch_id bigint, loaded_at timestamp")
    t = dt.datetime(2024, 3, 1)
    full = [(f, i, notif, "2024-03-01 09:00:00", "s", "MAJOR", tipo, "LX1", "HFC", 1, "o", "d", 1, "m", b, t)
            for f, i, notif, tipo, b in rows]
    return spark.createDataFrame(full, schema)


def test_alarm_rules_route_each_row_once(spark):
    raw = _alarm_raw(spark, [
        ("N", 1, "2024-03-01 10:00:00", "H", 1),      # curated
        ("N", 2, "n/a", "H", 1),                      # bad time
        ("N", 3, "2024-02-30 10:00:00", "H", 1),      # impossible date
        ("NT", 4, None, "H", 1),                      # NULL time
        ("N", 5, "2024-03-01 10:00:00", "HH", 2),     # two letters
        ("N", 6, "2024-03-01 10:00:00", "", 2),       # empty
        ("N", 7, "2024-03-01 10:00:00", None, 2),     # NULL type
        ("Y", 8, "2024-03-01 10:00:00", "H", 2),      # already done
        ("N", 9, "2024-03-01 10:00:00", "H", 2),      # repeated row
        ("N", 9, "2024-03-01 10:00:00", "H", 2),
    ])
    lake = Lake(spark, new_area(spark, "t-alarm"))
    run = curation.curate(spark, raw, _rules(spark, "alarm"), ALARM, lake)
    assert (run.good, run.bad) == (3, 6)
    out = curation.curated_and_rejected(lake, ALARM)
    rows = {r.id_alarm: r for r in out.collect()}
    assert rows[1].dq_status is None and rows[9].dq_status is None
    assert all(rows[i].dq_status == "O" for i in (2, 3, 4, 5, 6, 7))
    assert 8 not in rows
    assert out.select("alarm_sk").distinct().count() == out.count() == 9
    assert out.select("crtd_dttm").distinct().count() == 1


def test_rerun_adds_nothing_and_crash_rerun_is_stable(spark):
    raw = _alarm_raw(spark, [("N", i, "2024-03-01 10:00:00", "H" if i % 3 else "XX", 1 + i % 2) for i in range(40)])
    rules = _rules(spark, "alarm")
    lake = Lake(spark, new_area(spark, "t-rerun"))
    first = curation.curate(spark, raw, rules, ALARM, lake)
    before = sorted(tuple(r) for r in curation.curated_and_rejected(lake, ALARM).drop("crtd_dttm").collect())
    second = curation.curate(spark, raw, rules, ALARM, lake)
    assert first.status == "done" and second.status == "no data"
    after = sorted(tuple(r) for r in curation.curated_and_rejected(lake, ALARM).drop("crtd_dttm").collect())
    assert before == after

    # A crash after the table writes but before the batches are marked done:
    crashed = Lake(spark, new_area(spark, "t-crash"))
    n_claims = curation.claim(raw, crashed, ALARM).count()
    curation.curate(spark, raw, rules, ALARM, crashed)
    # Forget the progress marker, as if the final write never happened.
    crashed.truncate("alarm_processed", curation.BATCHES)
    curation.curate(spark, raw, rules, ALARM, crashed)
    again = sorted(tuple(r) for r in curation.curated_and_rejected(crashed, ALARM).drop("crtd_dttm").collect())
    assert again == before and n_claims == 2


def test_late_rows_of_a_finished_batch_are_curated(spark):
    rules, lake = _rules(spark, "alarm"), Lake(spark, new_area(spark, "t-late"))
    rows = [("N", i, "2024-03-01 10:00:00", "H", 1) for i in range(5)]
    curation.curate(spark, _alarm_raw(spark, rows[:3]), rules, ALARM, lake)
    again = curation.curate(spark, _alarm_raw(spark, rows), rules, ALARM, lake)
    out = curation.curated_and_rejected(lake, ALARM)
    assert again.status == "done" and sorted(r.id_alarm for r in out.collect()) == [0, 1, 2, 3, 4]
    assert lake.read("curation_runs").count() == 2


def test_nothing_to_claim_gives_empty_tables(spark):
    lake = Lake(spark, new_area(spark, "t-none"))
    run = curation.curate(spark, _alarm_raw(spark, [("Y", 1, "2024-03-01 10:00:00", "H", 1)]), _rules(spark, "alarm"), ALARM, lake)
    assert run.status == "no data" and curation.curated_and_rejected(lake, ALARM).count() == 0
    assert [r.status for r in lake.read("curation_runs").collect()] == ["no data"]


def test_no_row_is_lost_when_claims_are_joined_by_shuffle(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/alarm_raw.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lake = Lake(spark, new_area(spark, "t-shuffle"))
        curation.curate(spark, raw, _rules(spark, "alarm"), ALARM, lake)
        out = curation.curated_and_rejected(lake, ALARM)
        n = out.count()
        assert n == raw.where(F.col("wm_flag").isin("N", "NT")).count() == out.select("alarm_sk").distinct().count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_feed_rules_on_hand_written_rows(spark):
    dev = spark.createDataFrame([
        ("N", "d1", 9.5, "L1", "10:20:A3:40:50:6B", "a1", 1),
        ("N", "d2", 10.0, "L1", "10:20:A3:40:50:6B", "a1", 1),
        ("N", "d3", None, "L1", "10:20:A3:40:50:6B", "a1", 1),
        ("N", "d4", 9.5, "L1", "10:20:A3:40:50:6B", "123", 1),
        ("N", "d5", 9.5, "L1", "AA:BB:CC:DD:EE:FF", "a1", 1),
    ], "wm_flag string, deviceid string, latencyaverage float, lineid string, mac string, stationtype string, "
       "batch_id bigint")
    dev = dev.select("*", F.lit(-60).alias("rssi"), F.lit("[]").alias("rssihistogramavgtput"),
                     F.lit("[]").alias("rssihistogramcount"), F.lit(1000).cast("bigint").alias("throughputactiveaverage"),
                     F.lit(0).alias("ticket_7d"))
    lake = Lake(spark, new_area(spark, "t-dev"))
    curation.curate(spark, dev, _rules(spark, "inhome"), DEVICE, lake)
    got = {r.deviceid: r.dq_status for r in curation.curated_and_rejected(lake, DEVICE).collect()}
    assert got == {"d1": None, "d2": "O", "d3": "O", "d4": "O", "d5": "O"}

    modem = spark.createDataFrame([
        ("N", "2024-03-01 10:00:00", "m1"), ("N", "2024/03/01 10:00", "m2"), ("N", "2024-13-45 10:00:00", "m3"),
        ("N", "2024-03-01 10:00:00", "")], "wm_flag string, metrics_date string, mac_addr string")
    modem = modem.select("*", F.lit(1).cast("bigint").alias("ccer_dn"), F.lit(1).cast("bigint").alias("cer_dn"),
                         F.lit("ch").alias("downstream_name"), F.lit("h").alias("hub"),
                         F.lit(1.0).cast("float").alias("rx_power_dn"), F.lit(30.0).cast("float").alias("snr_dn"),
                         F.lit(1).cast("bigint").alias("batch_id"))
    lake = Lake(spark, new_area(spark, "t-modem"))
    curation.curate(spark, modem, _rules(spark, "cablemodem"), MODEM, lake)
    got = {r.mac_addr: (r.dq_status, r.metrics_date) for r in curation.curated_and_rejected(lake, MODEM).collect()}
    assert got["m1"][0] is None and got["m2"][0] == "O" and got[""][0] == "O"
    assert got["m3"] == (None, None)

    outage = spark.createDataFrame([("N", "cable cut"), ("N", "-12.5"), ("N", ""), ("N", " ")],
                                   "wm_flag string, observation string")
    cols = {c: F.lit(None).cast("string") for c in OUTAGE.columns if c != "observation"}
    for c in ("id_breakdown", "total_lr", "total_breakdown", "parque"):
        cols[c] = F.lit(1).cast("bigint")
    cols["date_forecast"] = F.lit("03/01/2024 02:30 PM")
    outage = outage.withColumns(cols).withColumn("batch_id", F.lit(1).cast("bigint"))
    lake = Lake(spark, new_area(spark, "t-outage"))
    curation.curate(spark, outage, _rules(spark, "breakdown"), OUTAGE, lake)
    got = {r.observation: (r.dq_status, r.date_forecast) for r in curation.curated_and_rejected(lake, OUTAGE).collect()}
    assert got["cable cut"][0] is None and got[" "][0] is None
    assert got["-12.5"][0] == "O" and got[""][0] == "O"
    assert got["cable cut"][1] == dt.datetime(2024, 3, 1, 14, 30)


TOPOLOGY_SQL = """
WITH r AS (
  SELECT CASE WHEN coalesce(length(cod_gr_elem) <= 12, false) THEN 'curated' ELSE 'rejected' END AS side,
         try_cast(trim(num_hsi) AS BIGINT) AS num_hsi, cod_ac, cod_gr_elem, designation, cod_pt, source_file
  FROM topology_drop),
f AS (SELECT side, num_hsi, cod_gr_elem, designation, cod_pt, min(source_file) AS first FROM r GROUP BY ALL)
SELECT r.side, r.num_hsi, r.cod_ac, r.cod_gr_elem, r.designation, r.cod_pt, r.source_file
FROM r JOIN f ON r.side = f.side AND r.num_hsi IS NOT DISTINCT FROM f.num_hsi
  AND r.cod_gr_elem IS NOT DISTINCT FROM f.cod_gr_elem AND r.designation IS NOT DISTINCT FROM f.designation
  AND r.cod_pt IS NOT DISTINCT FROM f.cod_pt AND r.source_file = f.first
"""


def test_topology_merge_matches_sql_and_second_load_adds_nothing(spark, odd):
    lake = Lake(spark, new_area(spark, "t-topo"))
    drops = spark.read.parquet(f"{odd}/topology_drop.parquet")
    first = topology.load_topology(lake, drops, curation.now_utc())
    assert_same_rows(first.drop("crtd_dttm", "crtd_by"), TOPOLOGY_SQL, odd)
    second = topology.load_topology(lake, drops, curation.now_utc())
    assert second.count() == 0
