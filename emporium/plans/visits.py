"""Visits to the app, cut from its page log, and the orders they led to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.timeparts import parse_instant, utc_date
from emporium.operators.scan import running_by_key
from emporium.plans.orders import successful_orders

# A visit ends when its customer opens no page for this long; an order this soon after the last
# page still belongs to it.
PAUSE_MINUTES = 30


def visits(raw_views: DataFrame) -> DataFrame:
    """One row per visit: a longest run of one customer's page views without a longer pause.

    Lines logged twice count once; lines without a customer or a valid time are left out. Both
    passes in time order split a very active customer over many tasks.
    """
    views = raw_views.distinct().select(
        "customer_id", "product_id", F.unix_micros(parse_instant("viewed_at")).alias("at")).where(
        F.col("at").isNotNull()).withColumn("nothing", F.lit(0))
    timed = running_by_key(views, "customer_id", ["at"], "nothing", "at")
    pause = F.col("at") - F.col("previous_mark")
    opens = F.when(pause <= PAUSE_MINUTES * 60_000_000, 0).otherwise(1)
    # Of views at the same moment, the one that opens the visit comes first in the second pass too.
    marked = timed.select("customer_id", "product_id", "at", opens.alias("opens"),
                          (-opens).alias("place"))
    numbered = running_by_key(marked, "customer_id", ["at", "place"], "opens", "at")
    return numbered.groupBy("customer_id", F.col("running_sum").alias("visit")).agg(
        F.timestamp_micros(F.min("at")).alias("started_at"),
        F.timestamp_micros(F.max("at")).alias("ended_at"),
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("product_id").alias("products")).drop("visit")


def visits_with_orders(raw_views: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Every visit with the number and value of the successful orders placed in it or up to half an
    hour after its last page; amounts that are missing or invalid add nothing.

    Visits and orders meet by customer and day, so the join compares an order only with the visits
    of its day, however active the customer.
    """
    until = F.col("ended_at") + F.make_dt_interval(mins=F.lit(PAUSE_MINUTES))
    by_day = visits(raw_views).withColumn("day", F.explode(F.sequence(
        utc_date("started_at"), utc_date(until))))
    placed = successful_orders(raw_orders).select(
        F.col("customer_id").alias("buyer"), "created_ts", "amount",
        utc_date("created_ts").alias("order_day"))
    inside = ((F.col("customer_id") == F.col("buyer")) & (F.col("day") == F.col("order_day"))
              & F.col("created_ts").between(F.col("started_at"), until))
    return by_day.join(placed, inside, "left").groupBy(
        "customer_id", "started_at", "ended_at", "views", "products").agg(
        F.count("created_ts").alias("orders"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("revenue"))


# Reference SQL (DuckDB).
VISITS_WITH_ORDERS_SQL = """
WITH timed AS (
  SELECT customer_id, product_id, TRY_CAST(replace(viewed_at, 'Z', '') AS TIMESTAMP) AS seen_at
  FROM (SELECT DISTINCT * FROM shop_views)),
marked AS (
  SELECT *, CASE WHEN seen_at - lag(seen_at) OVER (PARTITION BY customer_id ORDER BY seen_at)
                      <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
  FROM timed WHERE seen_at IS NOT NULL),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY seen_at) AS visit FROM marked),
visits AS (
  SELECT customer_id, min(seen_at) AS started_at, max(seen_at) AS ended_at, count(*) AS views,
         count(DISTINCT product_id) AS products
  FROM numbered GROUP BY customer_id, visit),
placed AS (
  SELECT booking_id, customer_id, TRY_CAST(replace(created_at, 'Z', '') AS TIMESTAMP) AS created_at,
         any_value(TRY_CAST(total_amount AS DOUBLE)) AS amount
  FROM shop_orders WHERE payment_status = 'Success' GROUP BY ALL)
SELECT v.customer_id, started_at, ended_at, views, products, count(booking_id) AS orders,
       coalesce(sum(amount), 0.0) AS revenue
FROM visits AS v LEFT JOIN placed AS o
  ON o.customer_id = v.customer_id AND created_at BETWEEN started_at AND ended_at + INTERVAL 30 MINUTE
GROUP BY ALL
"""
