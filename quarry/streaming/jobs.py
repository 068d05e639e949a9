"""Structured Streaming jobs: the batch functions applied per micro-batch.

Every job reads landed files as a stream, processes each micro-batch with
``foreachBatch`` and writes tables whose partitions are keyed by the
micro-batch id, replaced (not appended) on write. A micro-batch replayed
after a failure therefore overwrites its own output instead of duplicating
it; the checkpoint guarantees each landed file is taken exactly once.
Summaries are recomputed from small per-batch tables after each batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timestamps import FEED_FORMATS, parse_timestamp
from quarry.operators.quality import Rule, flag_rows
from quarry.plans.feeds import ACTOR, ALARM
from quarry.session import table_path
from quarry.sources.files import stream_files
from quarry.sources.lake import Lake

EPOCH = "epoch"


def drain(stream: DataFrame, lake: Lake, name: str, handler: Callable[[DataFrame, int], None],
          output_mode: str = "append") -> None:
    """Process everything available now, in micro-batches, then stop."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
         .option("checkpointLocation", lake.path(f"_checkpoints/{name}"))
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _with_epoch(df: DataFrame, epoch: int) -> DataFrame:
    return df.withColumn(EPOCH, F.lit(int(epoch)).cast("long"))


def forward_rows(spark: SparkSession, source: str, lake: Lake, target: str, transform: Callable[[DataFrame], DataFrame],
                 max_files_per_trigger: int | None = None) -> None:
    """Append the transformed rows that one table gained since the last run to the next table."""
    def handle(batch: DataFrame, epoch: int) -> None:
        lake.replace_partitions(_with_epoch(transform(batch), epoch), target, [EPOCH])

    drain(stream_files(spark, source, max_files_per_trigger=max_files_per_trigger), lake, target, handle)


# ------------------------------------------------------------- modem readings

def typed_readings(raw: DataFrame) -> DataFrame:
    """Modem readings with a parsed time, whole numbers and load stamps."""
    return raw.select("hub", "mac_addr", parse_timestamp("metrics_date", FEED_FORMATS[:2]).alias("metrics_date"), "downstream_name",
                      "cer_dn", "ccer_dn", *[F.col(c).try_cast("bigint").alias(c) for c in ("snr_dn", "rx_power_dn")],
                      F.current_timestamp().alias("crtd_dttm"), F.lit(ACTOR).alias("crtd_by"))


def stream_modem_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.session import new_area
    lake = Lake(spark, new_area(spark, "modem-stream"))
    forward_rows(spark, table_path(data_dir, "modem_raw"), lake, "modem_readings", typed_readings)
    return lake.read("modem_readings").drop(EPOCH)


# ------------------------------------------------------------- alarms

def quarantine_alarm_stream(spark: SparkSession, source: str, rules: list[Rule], lake: Lake,
                            max_files_per_trigger: int | None = None) -> None:
    """Keep curated and rejected alarm tables and per-rule violation counts in step with the feed."""
    stream = stream_files(spark, source, max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        flagged = flag_rows(batch, rules).select(
            "batch_id", *ALARM.typed(),
            F.when(F.col("good_flag") == 1, F.lit(None).cast("string")).otherwise(F.lit("O")).alias("dq_status"),
            "good_flag", "failed_rules")
        flagged = _with_epoch(flagged, epoch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lake.replace_partitions(flagged.where("good_flag = 1").drop("good_flag", "failed_rules"),
                                    "alarm_stream_curated", [EPOCH])
            lake.replace_partitions(flagged.where("good_flag = 0").drop("good_flag"),
                                    "alarm_stream_rejected", [EPOCH])
            counts = flagged.agg(*[F.count_if(F.array_contains("failed_rules", r.name)).alias(f"r{r.seq}")
                                   for r in rules], F.count(F.lit(1)).alias("rows"))
            long = counts.select("rows", F.inline(F.array(*[
                F.struct(F.lit(r.seq).alias("seq"), F.lit(r.name).alias("rule"), F.col(f"r{r.seq}").alias("violations"))
                for r in rules])))
            lake.replace_partitions(_with_epoch(long, epoch), "alarm_stream_rule_counts", [EPOCH])
        finally:
            flagged.unpersist()

    drain(stream, lake, "alarm_quarantine", handle)


def stream_quarantine_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.plans.quality_jobs import load_rules
    from quarry.operators.quality import rules_for
    from quarry.session import new_area
    lake = Lake(spark, new_area(spark, "alarm-stream"))
    rules = rules_for(load_rules(spark, data_dir), "alarm")
    quarantine_alarm_stream(spark, table_path(data_dir, "alarm_raw"), rules, lake)
    cols = ["batch_id", *ALARM.columns, "dq_status"]
    parts = [lake.read(n).select(*cols) for n in ("alarm_stream_curated", "alarm_stream_rejected") if lake.exists(n)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def supplier_quality_stream(spark: SparkSession, source: str, rules: list[Rule], lake: Lake,
                            max_files_per_trigger: int | None = None) -> None:
    """Running good/bad counts per supplier (streaming state), summary overwritten per batch."""
    from quarry.operators.quality import combined_predicate
    stream = stream_files(spark, source, max_files_per_trigger=max_files_per_trigger)
    ok = combined_predicate(rules)
    counts = stream.groupBy("name_sub_supplier").agg(F.count_if(ok).alias("good"), F.count_if(~ok).alias("bad"))

    def handle(batch: DataFrame, epoch: int) -> None:
        lake.overwrite(batch, "supplier_quality")

    drain(counts, lake, "supplier_quality", handle, output_mode="complete")


def stream_supplier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.functions.numbers import percent_half_up
    from quarry.operators.quality import rules_for
    from quarry.plans.quality_jobs import load_rules
    from quarry.session import new_area
    lake = Lake(spark, new_area(spark, "supplier-stream"))
    rules = rules_for(load_rules(spark, data_dir), "alarm")
    supplier_quality_stream(spark, table_path(data_dir, "alarm_raw"), rules, lake)
    s = lake.read("supplier_quality")
    total = F.col("good") + F.col("bad")
    return s.select("name_sub_supplier", "good", "bad", total.alias("total"),
                    percent_half_up(F.col("bad"), total).alias("pct_bad"))


# ------------------------------------------------------------- line changes

EMAIL = r"^([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})$"


class ExpectationFailed(RuntimeError):
    pass


def line_change_expectations() -> dict:
    op = F.col("operation")
    is_delete = F.coalesce(op == "DELETE", F.lit(False))
    return {
        "fail_line_id": F.col("line_id").isNull(),
        "fail_metrics_date": ~F.coalesce(F.col("metrics_date") > F.lit("2021-01-01"), F.lit(False)),
        "drop_operation": op.isNull(),
        "drop_email": ~is_delete & ~F.coalesce(F.col("email").rlike(EMAIL), F.lit(False)),
        "warn_name": ~is_delete & F.col("deviceid").isNull(),
        "warn_address": ~is_delete & (F.col("address").isNull() | F.col("city").isNull()
                                      | F.col("state").isNull() | F.col("zip_code").isNull()),
    }


def validate_line_stream(spark: SparkSession, source: str, lake: Lake,
                         max_files_per_trigger: int | None = None) -> None:
    """Fail, drop or warn per expectation; violation counts per batch; kept rows appended."""
    stream = stream_files(spark, source, max_files_per_trigger=max_files_per_trigger)
    exp = line_change_expectations()

    def handle(batch: DataFrame, epoch: int) -> None:
        counts = batch.agg(*[F.count_if(c).alias(n) for n, c in exp.items()]).first()
        failed = {n: counts[n] for n in exp if n.startswith("fail_") and counts[n]}
        if failed:
            raise ExpectationFailed(f"expectations failed in micro-batch {epoch}: {failed}")
        metrics = spark.createDataFrame([(n, int(counts[n])) for n in exp], "expectation string, violations long")
        lake.replace_partitions(_with_epoch(metrics, epoch), "line_expectation_counts", [EPOCH])
        kept = batch.where(~exp["drop_operation"] & ~exp["drop_email"]).select(
            "commit_version", "line_id", "operation", "deviceid", "metrics_date", "address", "city", "state",
            "zip_code", "email", exp["warn_name"].alias("warn_name"), exp["warn_address"].alias("warn_address"))
        lake.replace_partitions(_with_epoch(kept, epoch), "line_validated", [EPOCH])

    drain(stream, lake, "line_validation", handle)


def validate_line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.session import new_area
    lake = Lake(spark, new_area(spark, "line-stream"))
    validate_line_stream(spark, table_path(data_dir, "line_change"), lake)
    return lake.read("line_validated").drop(EPOCH)


# ------------------------------------------------------------- toll messages

def toll_message_stream(spark: SparkSession, source: str, lake: Lake, jdbc_url: str | None = None,
                        max_files_per_trigger: int | None = None) -> None:
    """Parse messages, quarantine malformed ones, load each (topic, partition, offset) once.

    Redeliveries are removed within the batch and against rows loaded by
    earlier batches; that check reads only rows of the batch's topic
    partitions at or after its smallest offset. Per-batch counts per plaza,
    hour and vehicle type feed the traffic summary.
    """
    from quarry.plans.tolls import parse_messages
    from quarry.sources.files import write_external
    stream = stream_files(spark, source, max_files_per_trigger=max_files_per_trigger)
    cols = ["topic", "partition", "offset", "passed_at", "vehicle_id", "vehicle_type", "plaza_id"]

    def handle(batch: DataFrame, epoch: int) -> None:
        parsed = parse_messages(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            bad = parsed.where(~F.col("ok")).select("topic", "partition", "offset", "text")
            lake.replace_partitions(_with_epoch(bad, epoch), "toll_quarantine", [EPOCH])
            good = parsed.where("ok").select(*cols).dropDuplicates(["topic", "partition", "offset"])
            if lake.exists("toll_live"):
                starts = good.groupBy("topic", "partition").agg(F.min("offset").alias("start")).collect()
                if starts:
                    cond = None
                    for r in starts:
                        c = ((F.col("topic") == r["topic"]) & (F.col("partition") == r["partition"])
                             & (F.col("offset") >= r["start"]))
                        cond = c if cond is None else cond | c
                    seen = (lake.read("toll_live").where((F.col(EPOCH) < epoch) & cond)
                            .select("topic", "partition", "offset"))
                    good = good.join(seen, ["topic", "partition", "offset"], "left_anti")
            good = _with_epoch(good, epoch)
            lake.replace_partitions(good, "toll_live", [EPOCH])
            fresh = lake.read("toll_live").where(F.col(EPOCH) == epoch)
            counts = fresh.groupBy("plaza_id", F.date_trunc("hour", "passed_at").alias("hour"),
                                   F.upper("vehicle_type").alias("vehicle_type")).agg(
                F.count(F.lit(1)).alias("vehicles"))
            lake.replace_partitions(_with_epoch(counts, epoch), "toll_hourly_counts", [EPOCH])
            summary = (lake.read("toll_hourly_counts").groupBy("plaza_id", "hour", "vehicle_type")
                       .agg(F.sum("vehicles").cast("bigint").alias("vehicles")))
            lake.overwrite(summary, "toll_traffic")
            if jdbc_url:
                write_external(fresh.select(*cols), jdbc_url, "live_toll_data")
        finally:
            parsed.unpersist()

    drain(stream, lake, "toll_messages", handle)


def stream_toll_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.session import new_area
    lake = Lake(spark, new_area(spark, "toll-stream"))
    toll_message_stream(spark, table_path(data_dir, "toll_message"), lake)
    return lake.read("toll_live").drop(EPOCH)


def toll_traffic_by_plaza(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.session import new_area
    lake = Lake(spark, new_area(spark, "toll-traffic"))
    toll_message_stream(spark, table_path(data_dir, "toll_message"), lake)
    return lake.read("toll_traffic")


# ------------------------------------------------------------- orders

def order_stream(spark: SparkSession, source: str, shoppers: DataFrame, lake: Lake,
                 max_files_per_trigger: int | None = None) -> None:
    """Cleaned orders by order date (and batch), dropped-row counts, and the summary of the
    order dates each batch touched refreshed after it."""
    from quarry.plans.orders import clean_orders, sales_summary
    stream = stream_files(spark, source, max_files_per_trigger=max_files_per_trigger)

    def handle(batch: DataFrame, epoch: int) -> None:
        dropped = batch.where(F.col("order_number").isNull()).agg(F.count(F.lit(1)).alias("dropped"))
        lake.replace_partitions(_with_epoch(dropped, epoch), "order_drop_counts", [EPOCH])
        cleaned = _with_epoch(clean_orders(batch, shoppers), epoch)
        lake.replace_partitions(cleaned, "orders_clean", ["order_date", EPOCH])
        if not lake.exists("orders_clean"):
            return
        # Refresh only the order dates this batch touched (a handful per batch): the
        # partition filter prunes the cleaned table to those dates.
        dates = [r[0] for r in lake.read("orders_clean").where(F.col(EPOCH) == epoch)
                 .select("order_date").distinct().collect()]
        if not dates:
            return
        known = [d for d in dates if d is not None]
        touched = F.col("order_date").isin(known) if known else F.lit(False)
        if len(known) < len(dates):
            touched = touched | F.col("order_date").isNull()
        fresh = sales_summary(lake.read("orders_clean").where(touched))
        lake.replace_partitions(fresh, "sales_summary", ["order_date"])

    drain(stream, lake, "orders", handle)


def orders_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    from quarry.session import new_area
    from quarry.sources.raw import read_raw
    lake = Lake(spark, new_area(spark, "order-stream"))
    order_stream(spark, table_path(data_dir, "order_feed"), read_raw(spark, data_dir, "shopper"), lake)
    return lake.read("sales_summary").select("city", "order_date", "customer_id", "customer_name", "curr",
                                             "sales", "qty", "items")


# ------------------------------------------------------ reference SQL (DuckDB)

STREAM_QUARANTINE_ALARMS_SQL = """
SELECT batch_id, id_alarm, try_cast(date_time_notif AS TIMESTAMP) AS date_time_notif,
       try_strptime(date_time, '%Y-%m-%d %H:%M:%S') AS date_time, name_sub_supplier, gravity, tipo_notif, cod_local,
       technology_name, ins_sub_sup, object, desc_alm, id_notif, mac_id,
       CASE WHEN coalesce(length(tipo_notif) = 1, false)
             AND coalesce(try_cast(date_time_notif AS TIMESTAMP) IS NOT NULL, false) THEN NULL ELSE 'O' END AS dq_status
FROM alarm_raw
"""

STREAM_SUPPLIER_QUALITY_SQL = """
WITH f AS (SELECT name_sub_supplier, coalesce(length(tipo_notif) = 1, false)
                  AND coalesce(try_cast(date_time_notif AS TIMESTAMP) IS NOT NULL, false) AS ok FROM alarm_raw)
SELECT name_sub_supplier, count_if(ok) AS good, count_if(NOT ok) AS bad, count(*) AS total,
       CAST((20000 * count_if(NOT ok) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS pct_bad
FROM f GROUP BY name_sub_supplier
"""

#: Without the time of loading.
STREAM_MODEM_READINGS_SQL = """
SELECT hub, mac_addr, coalesce(try_strptime(metrics_date, '%Y-%m-%d %H:%M:%S'), try_strptime(metrics_date, '%Y/%m/%d %H:%M'))
         AS metrics_date, downstream_name, cer_dn, ccer_dn, CAST(trunc(snr_dn) AS BIGINT) AS snr_dn,
       CAST(trunc(rx_power_dn) AS BIGINT) AS rx_power_dn, 'data_engineer_group' AS crtd_by
FROM modem_raw
"""

VALIDATE_LINE_CHANGES_SQL = r"""
SELECT commit_version, line_id, operation, deviceid, metrics_date, address, city, state, zip_code, email,
       coalesce(operation <> 'DELETE', true) AND deviceid IS NULL AS warn_name,
       coalesce(operation <> 'DELETE', true) AND (address IS NULL OR city IS NULL OR state IS NULL OR zip_code IS NULL)
         AS warn_address
FROM line_change
WHERE operation IS NOT NULL
  AND (operation = 'DELETE'
       OR coalesce(regexp_full_match(email, '([a-zA-Z0-9_\-\.]+)@([a-zA-Z0-9_\-\.]+)\.([a-zA-Z]{2,5})'), false))
"""
