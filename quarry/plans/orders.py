"""Order feed: cleaned orders enriched with the customer dimension, and reports on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.timestamps import from_epoch
from quarry.sources.raw import read_raw

CUSTOMER_COLUMNS = ["state", "city", "lon", "lat", "units_purchased", "loyalty_segment"]


def clean_orders(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Orders with a number, typed times, and customer columns by exact (id, name) match.

    Works on a batch or a streaming frame (stream-to-static left join).
    """
    kept = orders.where(F.col("order_number").isNotNull())
    timed = kept.withColumn("order_ts", from_epoch("order_datetime", "s")).withColumn(
        "order_date", F.to_date("order_ts"))
    dim = shoppers.select("customer_id", "customer_name", *CUSTOMER_COLUMNS)
    return timed.join(dim, ["customer_id", "customer_name"], "left")


def sales_summary(cleaned: DataFrame) -> DataFrame:
    """Per city, date, customer and currency: sum of price (not price x qty), sum of qty, items."""
    items = cleaned.where(F.col("city").isNotNull()).select(
        "city", "order_date", "customer_id", "customer_name", F.explode("ordered_products").alias("p"))
    return items.groupBy("city", "order_date", "customer_id", "customer_name", F.col("p.curr").alias("curr")).agg(
        F.sum("p.price").cast("bigint").alias("sales"), F.sum("p.qty").cast("bigint").alias("qty"),
        F.count(F.lit(1)).alias("items"))


def shopper_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loyalty segment and city: orders, distinct customers, spend and units."""
    cleaned = clean_orders(read_raw(spark, data_dir, "order_feed"), read_raw(spark, data_dir, "shopper"))
    zero = F.lit(0).cast("bigint")
    spend = F.aggregate(F.coalesce("ordered_products", F.array()), zero,
                        lambda acc, x: acc + F.coalesce(x["price"], zero))
    units = F.aggregate(F.coalesce("ordered_products", F.array()), zero,
                        lambda acc, x: acc + F.coalesce(x["qty"], zero))
    return cleaned.groupBy("loyalty_segment", "city").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.sum(spend).cast("bigint").alias("spend"), F.sum(units).cast("bigint").alias("units"))


_CLEAN_SQL = """
WITH c AS (SELECT o.*, CAST(to_timestamp(CAST(o.order_datetime AS BIGINT)) AS DATE) AS order_date,
                  s.state, s.city, s.lon, s.lat, s.units_purchased, s.loyalty_segment
           FROM order_feed o LEFT JOIN shopper s
             ON o.customer_id = s.customer_id AND o.customer_name = s.customer_name
           WHERE o.order_number IS NOT NULL)
"""

SHOPPER_ORDER_PROFILE_SQL = _CLEAN_SQL + """
SELECT loyalty_segment, city, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(coalesce(list_sum(list_transform(ordered_products, lambda x: coalesce(x.price, 0))), 0)) AS BIGINT) AS spend,
       CAST(sum(coalesce(list_sum(list_transform(ordered_products, lambda x: coalesce(x.qty, 0))), 0)) AS BIGINT) AS units
FROM c GROUP BY loyalty_segment, city
"""

ORDERS_TO_SALES_SQL = _CLEAN_SQL + """,
i AS (SELECT city, order_date, customer_id, customer_name, unnest(ordered_products) AS p FROM c WHERE city IS NOT NULL)
SELECT city, order_date, customer_id, customer_name, p.curr AS curr, CAST(sum(p.price) AS BIGINT) AS sales,
       CAST(sum(p.qty) AS BIGINT) AS qty, count(*) AS items
FROM i GROUP BY ALL
"""
