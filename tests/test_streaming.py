import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators.quality import rules_for
from quarry.plans import orders, tolls
from quarry.plans.quality_jobs import load_rules
from quarry.session import new_area
from quarry.sources.lake import Lake
from quarry.streaming import jobs as j
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("query,sql", [
    (j.stream_quarantine_alarms, j.STREAM_QUARANTINE_ALARMS_SQL),
    (j.stream_supplier_quality, j.STREAM_SUPPLIER_QUALITY_SQL),
    (j.validate_line_changes, j.VALIDATE_LINE_CHANGES_SQL),
    (j.orders_to_sales, orders.ORDERS_TO_SALES_SQL),
    (orders.shopper_order_profile, orders.SHOPPER_ORDER_PROFILE_SQL),
    (tolls.consolidate_tolls, tolls.CONSOLIDATE_TOLLS_SQL),
], ids=["quarantine", "supplier", "lines", "sales", "profile", "tolls"])
def test_stream_equals_batch_sql(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), sql, odd)


def _land_by_batch(spark, src, folder):
    """Copy a table into one landed file per batch_id, as files would arrive."""
    df = spark.read.parquet(src)
    for b in sorted(r[0] for r in df.select("batch_id").distinct().collect()):
        df.where(F.col("batch_id") == b).coalesce(1).write.parquet(os.path.join(folder, f"b{b}"))
    return folder


def test_alarm_stream_restart_and_micro_batches(spark, sf001):
    landing = tempfile.mkdtemp(prefix="landing-")
    _land_by_batch(spark, f"{sf001}/alarm_raw.parquet", os.path.join(landing, "raw"))
    rules = rules_for(load_rules(spark, sf001), "alarm")
    lake = Lake(spark, new_area(spark, "t-stream"))
    src = os.path.join(landing, "raw", "*")
    j.quarantine_alarm_stream(spark, src, rules, lake, max_files_per_trigger=1)
    j.quarantine_alarm_stream(spark, src, rules, lake, max_files_per_trigger=1)   # restart: nothing new
    got = lake.read("alarm_stream_curated").count() + lake.read("alarm_stream_rejected").count()
    assert got == spark.read.parquet(f"{sf001}/alarm_raw.parquet").count()
    assert lake.read("alarm_stream_rule_counts").select("epoch").distinct().count() == 2


def test_toll_messages_dedupe_and_quarantine(spark, sf001):
    live = j.stream_toll_messages(spark, sf001)
    assert live.count() == live.select("topic", "partition", "offset").distinct().count()
    raw = spark.read.parquet(f"{sf001}/toll_message.parquet")
    parsed = tolls.parse_messages(raw)
    assert live.count() == parsed.where("ok").select("topic", "partition", "offset").distinct().count()
    traffic = j.toll_traffic_by_plaza(spark, sf001)
    assert traffic.agg(F.sum("vehicles")).first()[0] == live.count()




def test_reformat_ctime(spark):
    from quarry.functions.timestamps import reformat_ctime
    import datetime as dt
    df = spark.createDataFrame([("Fri Mar  1 09:05:07 2024",), ("junk",), (None,)], "s string")
    got = [r[0] for r in df.select(reformat_ctime("s")).collect()]
    assert got == [dt.datetime(2024, 3, 1, 9, 5, 7), None, None]


def test_order_stream_in_several_batches_equals_batch(spark, sf001):
    from quarry.plans.orders import clean_orders, sales_summary
    landing = tempfile.mkdtemp(prefix="orders-")
    feed = spark.read.parquet(f"{sf001}/order_feed.parquet")
    files = sorted(r[0] for r in feed.select("source_file").distinct().collect())[:4]
    for i, f in enumerate(files):
        feed.where(F.col("source_file") == f).coalesce(1).write.parquet(os.path.join(landing, f"f{i}"))
    shoppers = spark.read.parquet(f"{sf001}/shopper.parquet")
    lake = Lake(spark, new_area(spark, "t-orders"))
    j.order_stream(spark, os.path.join(landing, "*"), shoppers, lake, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in lake.read("sales_summary").select(
        "city", "order_date", "customer_id", "customer_name", "curr", "sales", "qty", "items").collect())
    landed = spark.read.parquet(os.path.join(landing, "*"))
    want = sorted(tuple(r) for r in sales_summary(clean_orders(landed, shoppers)).collect())
    assert got == want
