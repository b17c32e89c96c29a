"""Order-level reports over the raw order export.

An order is a distinct ``(booking_id, created_at)``: re-sent copies of a row count once, while
a retried booking (same id, later time) is a separate order. Amounts are parsed from text;
invalid or NULL amounts are skipped by sums and means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.baskets import parse_basket
from emporium.functions.casting import to_number
from emporium.functions.timeparts import hours_between, parse_instant, utc_date, utc_month
from emporium.operators.indexing import with_consecutive_index
from emporium.plans.marts import is_success, succeeded
from emporium.plans.silver import DISTINCT_ORDER_LINES_SQL

FAILED = "Failed"


def is_failed(status: str | Column = "payment_status") -> Column:
    """Payment failed: the status is exactly 'Failed' (NULL for a NULL status)."""
    col = F.col(status) if isinstance(status, str) else status
    return col == F.lit(FAILED)


def distinct_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per ``(booking_id, created_at)``; rows equal on both are copies."""
    return raw_orders.dropDuplicates(["booking_id", "created_at"])


def typed_orders(raw_orders: DataFrame) -> DataFrame:
    """Distinct orders with parsed time (``created_ts``), amount (``amount``) and flags."""
    return distinct_orders(raw_orders).withColumns({
        "created_ts": parse_instant("created_at"),
        "amount": to_number("total_amount"),
        "ok": succeeded(),
    })


def successful_orders(raw_orders: DataFrame) -> DataFrame:
    """Distinct orders whose payment status is exactly 'Success'. Copies share their status, so
    the filter comes first, where it reaches the scan."""
    return typed_orders(raw_orders.where(is_success()))


def daily_sales(raw_orders: DataFrame) -> DataFrame:
    """Per UTC day: successful and other orders, successful revenue and distinct buyers."""
    orders = typed_orders(raw_orders)
    return orders.groupBy(utc_date("created_ts").alias("order_date")).agg(
        F.count(F.when(F.col("ok"), F.lit(1))).alias("orders"),
        F.count(F.when(~F.col("ok"), F.lit(1))).alias("failed_orders"),
        F.coalesce(F.sum(F.when(F.col("ok"), F.col("amount"))), F.lit(0.0)).alias("revenue"),
        F.count_distinct(F.when(F.col("ok"), F.col("customer_id"))).alias("customers"),
    )


def payment_method_mix(raw_orders: DataFrame) -> DataFrame:
    """Orders and amounts per payment method and status, with the status's share of the
    method's orders."""
    mix = typed_orders(raw_orders).groupBy("payment_method", "payment_status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
    # One row per (method, status) pair: the window partitions are a handful of rows.
    per_method = Window.partitionBy("payment_method")
    return mix.withColumn("share", F.col("orders") / F.sum("orders").over(per_method))


def promo_code_usage(raw_orders: DataFrame) -> DataFrame:
    """Per promo code over successful orders: orders, buyers, discount and revenue."""
    orders = successful_orders(raw_orders).where(F.col("promo_code").isNotNull())
    return orders.groupBy("promo_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(to_number("promo_amount")).alias("promo_total"),
        F.sum("amount").alias("revenue"),
    )


def payment_failure_trend(raw_orders: DataFrame) -> DataFrame:
    """Per UTC month and payment method: orders, failed orders and the failure rate."""
    orders = typed_orders(raw_orders)
    trend = orders.groupBy(utc_month("created_ts").alias("month"), "payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(is_failed(), F.lit(1))).alias("failed"))
    return trend.withColumn("failure_rate", F.col("failed") / F.col("orders"))


def shipping_window_stats(raw_orders: DataFrame) -> DataFrame:
    """Per shipment fee: orders and the hours from order to delivery deadline."""
    orders = typed_orders(raw_orders).withColumn(
        "_hours", hours_between("created_ts", parse_instant("shipment_date_limit")))
    return orders.groupBy(to_number("shipment_fee").alias("shipment_fee")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("_hours").alias("min_hours"),
        F.avg("_hours").alias("avg_hours"),
        F.max("_hours").alias("max_hours"),
        F.count(F.when(F.col("_hours") < 0, F.lit(1))).alias("negative_windows"),
    )


def _valid_coordinate(column: str) -> Column:
    """A coordinate as a finite number of degrees, else NULL."""
    value = to_number(column)
    return F.when(F.abs(value) < float("inf"), value)


def delivery_grid_density(raw_orders: DataFrame) -> DataFrame:
    """Successful orders, revenue and buyers per one-degree cell of the delivery point."""
    orders = successful_orders(raw_orders).withColumns({
        "_lat": _valid_coordinate("shipment_location_lat"),
        "_long": _valid_coordinate("shipment_location_long"),
    }).where(F.col("_lat").isNotNull() & F.col("_long").isNotNull())
    return orders.groupBy(
        F.floor("_lat").try_cast("int").alias("cell_lat"),
        F.floor("_long").try_cast("int").alias("cell_long"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("revenue"),
        F.count_distinct("customer_id").alias("buyers"),
    )


def multi_order_sessions(raw_orders: DataFrame) -> DataFrame:
    """App sessions whose rows hold more than one distinct booking id."""
    rows = raw_orders.where(F.col("session_id").isNotNull()).withColumn(
        "created_ts", parse_instant("created_at"))
    sessions = rows.groupBy("session_id").agg(
        F.count_distinct("booking_id").alias("bookings"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("created_ts").alias("first_order"),
        F.max("created_ts").alias("last_order"),
    )
    return sessions.where(F.col("bookings") > 1)


def duplicate_orders(raw_orders: DataFrame) -> DataFrame:
    """Bookings held by more than one row: rows, distinct times, and whether any succeeded."""
    rows = raw_orders.withColumn("created_ts", parse_instant("created_at"))
    bookings = rows.groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("created_ts").alias("versions"),
        F.bool_or(succeeded()).alias("succeeded"),
    )
    return bookings.where(F.col("rows") > 1)


def payment_retry_recovery(raw_orders: DataFrame) -> DataFrame:
    """Per payment method of the first failure: failed bookings and those that later
    succeeded.

    A booking is recovered when one of its successful rows is later than its earliest failed
    row. One aggregate per booking (partially aggregated, so a booking with many rows is
    cheap) feeds one aggregate per method.
    """
    rows = raw_orders.withColumn("created_ts", parse_instant("created_at"))
    failed = is_failed()
    per_booking = rows.groupBy("booking_id").agg(
        F.bool_or(F.coalesce(failed, F.lit(False))).alias("_failed"),
        F.min(F.when(failed, F.struct(
            F.col("created_ts").isNull().alias("_no_time"), F.col("created_ts"),
            F.col("payment_method").isNull().alias("_no_method"),
            F.col("payment_method")))).alias("_first_failure"),
        F.max(F.when(is_success(), F.col("created_ts"))).alias("_last_success"),
    ).where(F.col("_failed"))
    per_booking = per_booking.withColumns({
        "payment_method": F.col("_first_failure.payment_method"),
        "_recovered": F.coalesce(
            F.col("_last_success") > F.col("_first_failure.created_ts"), F.lit(False)),
    })
    recovery = per_booking.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("failed_bookings"),
        F.count(F.when(F.col("_recovered"), F.lit(1))).alias("recovered_bookings"))
    return recovery.withColumn("recovery_rate",
                               F.col("recovered_bookings") / F.col("failed_bookings"))


def order_total_mismatch(raw_orders: DataFrame) -> DataFrame:
    """Orders whose total differs from basket value plus shipment fee minus promo.

    The basket value is summed over the parsed array in place (no explode, no shuffle beyond
    the order deduplication). Only orders with at least one line, every line priced and
    counted, and valid total, fee and promo are checked.
    """
    orders = distinct_orders(raw_orders).withColumns({
        "_basket": parse_basket("product_metadata"),
        "_total": to_number("total_amount"),
        "_fee": to_number("shipment_fee"),
        "_promo": to_number("promo_amount"),
    })
    complete = (F.size("_basket") > 0) & F.forall(
        "_basket", lambda x: x.isNotNull() & x.quantity.isNotNull() & x.item_price.isNotNull())
    checked = orders.where(
        F.col("_basket").isNotNull() & complete & F.col("_total").isNotNull()
        & F.col("_fee").isNotNull() & F.col("_promo").isNotNull())
    value = F.aggregate("_basket", F.lit(0.0),
                        lambda acc, x: acc + x.quantity.cast("double") * x.item_price.cast(
                            "double"))
    expected = checked.withColumn("expected_amount", value + F.col("_fee") - F.col("_promo"))
    return expected.where(F.col("_total") != F.col("expected_amount")).select(
        "booking_id", parse_instant("created_at").alias("created_at"),
        F.col("_total").alias("total_amount"), "expected_amount",
        (F.col("_total") - F.col("expected_amount")).alias("difference"))


def basket_size_histogram(raw_orders: DataFrame) -> DataFrame:
    """How many orders have each number of basket lines (orders without lines left out)."""
    sizes = distinct_orders(raw_orders).select(
        F.size(parse_basket("product_metadata")).alias("basket_size"))
    return sizes.where(F.col("basket_size") >= 1).groupBy("basket_size").agg(
        F.count(F.lit(1)).alias("orders"))


def order_keys(raw_orders: DataFrame) -> DataFrame:
    """Consecutive keys 1..n for every order row, in event-time order.

    The order is created_at as an instant, then booking_id, then the other columns as text,
    NULLs first, so keys do not depend on how the export is split. Equal rows take
    consecutive keys in any order.
    """
    rest = [c for c in raw_orders.columns if c not in ("created_at", "booking_id")]
    # A random last key spreads rows that are equal in every column over range partitions;
    # such rows may take their consecutive keys in any order.
    order = [F.asc_nulls_first("_ts"), F.asc_nulls_first("booking_id")] + [
        F.asc_nulls_first(F.col(c).cast("string")) for c in rest] + [F.col("_spread")]
    keyed = with_consecutive_index(
        raw_orders.withColumns({"_ts": parse_instant("created_at"), "_spread": F.rand(29)}),
        order, name="order_key", keep=["booking_id", "_ts"])
    return keyed.select("order_key", "booking_id", F.col("_ts").alias("created_at"))


def distinct_buyers_daily_approx(raw_orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct successful buyers per UTC day.

    Each day keeps a mergeable HLL sketch (Apache DataSketches): while a day has few buyers
    the sketch holds their hashed ids exactly, and beyond that its 2^``lg_config_k``
    registers give a relative error near 1.04 / sqrt(2^k) (under 1% at k = 14), in at most
    16 KiB per day whatever the number of buyers.
    """
    rows = raw_orders.where(is_success()).withColumn("created_ts", parse_instant("created_at"))
    sketches = rows.groupBy(utc_date("created_ts").alias("order_date")).agg(
        F.hll_sketch_agg("customer_id", lg_config_k).alias("_sketch"))
    return sketches.select("order_date",
                           F.hll_sketch_estimate("_sketch").alias("buyers_estimate"))


def order_amount_quantiles(raw_orders: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of successful order totals per method.

    ``percentile_approx`` returns values taken from the data with a rank error of at most
    n / ``accuracy``.
    """
    orders = successful_orders(raw_orders).where(F.col("amount").isNotNull())
    q = orders.groupBy("payment_method").agg(
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select("payment_method", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def preview_orders(raw_orders: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` raw order rows for a quick look."""
    return raw_orders.limit(n)


# Reference SQL (DuckDB) over the raw export tables, used to test the reports above. -----------

# Distinct orders with parsed time, amount and success flag.
DISTINCT_ORDERS_SQL = """
SELECT *,
       TRY_CAST(replace(created_at, 'Z', '') AS TIMESTAMP) AS created_ts,
       TRY_CAST(total_amount AS DOUBLE) AS amount,
       coalesce(payment_status = 'Success', false) AS ok
FROM (SELECT DISTINCT ON (booking_id, created_at) * FROM shop_orders) AS d
"""

DAILY_SALES_SQL = f"""
SELECT CAST(created_ts AS DATE) AS order_date,
       count(*) FILTER (WHERE ok) AS orders,
       count(*) FILTER (WHERE NOT ok) AS failed_orders,
       coalesce(sum(amount) FILTER (WHERE ok), 0.0) AS revenue,
       count(DISTINCT customer_id) FILTER (WHERE ok) AS customers
FROM ({DISTINCT_ORDERS_SQL}) AS o
GROUP BY 1
"""

PAYMENT_METHOD_MIX_SQL = f"""
SELECT payment_method, payment_status, orders, amount,
       orders / sum(orders) OVER (PARTITION BY payment_method) AS share
FROM (SELECT payment_method, payment_status, count(*) AS orders, sum(amount) AS amount
      FROM ({DISTINCT_ORDERS_SQL}) AS o GROUP BY 1, 2) AS m
"""

PROMO_CODE_USAGE_SQL = f"""
SELECT promo_code, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       sum(TRY_CAST(promo_amount AS DOUBLE)) AS promo_total, sum(amount) AS revenue
FROM ({DISTINCT_ORDERS_SQL}) AS o
WHERE ok AND promo_code IS NOT NULL
GROUP BY 1
"""

PAYMENT_FAILURE_TREND_SQL = f"""
SELECT CAST(date_trunc('month', CAST(created_ts AS DATE)) AS DATE) AS month, payment_method,
       count(*) AS orders,
       count(*) FILTER (WHERE payment_status = 'Failed') AS failed,
       count(*) FILTER (WHERE payment_status = 'Failed') / count(*) AS failure_rate
FROM ({DISTINCT_ORDERS_SQL}) AS o
GROUP BY 1, 2
"""

SHIPPING_WINDOW_STATS_SQL = f"""
SELECT TRY_CAST(shipment_fee AS DOUBLE) AS shipment_fee, count(*) AS orders,
       min(h) AS min_hours, avg(h) AS avg_hours, max(h) AS max_hours,
       count(*) FILTER (WHERE h < 0) AS negative_windows
FROM (SELECT *, (epoch_us(TRY_CAST(replace(shipment_date_limit, 'Z', '') AS TIMESTAMP))
                 - epoch_us(created_ts)) / 3600000000.0 AS h
      FROM ({DISTINCT_ORDERS_SQL}) AS o) AS w
GROUP BY 1
"""

DELIVERY_GRID_DENSITY_SQL = f"""
SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_long,
       count(*) AS orders, sum(amount) AS revenue, count(DISTINCT customer_id) AS buyers
FROM (SELECT *, TRY_CAST(shipment_location_lat AS DOUBLE) AS lat,
             TRY_CAST(shipment_location_long AS DOUBLE) AS lon
      FROM ({DISTINCT_ORDERS_SQL}) AS o WHERE ok) AS g
WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
  AND abs(lat) <= 360 AND abs(lon) <= 360
GROUP BY 1, 2
"""

MULTI_ORDER_SESSIONS_SQL = """
SELECT session_id, count(DISTINCT booking_id) AS bookings,
       count(DISTINCT customer_id) AS customers,
       min(TRY_CAST(replace(created_at, 'Z', '') AS TIMESTAMP)) AS first_order,
       max(TRY_CAST(replace(created_at, 'Z', '') AS TIMESTAMP)) AS last_order
FROM shop_orders
WHERE session_id IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT booking_id) > 1
"""

DUPLICATE_ORDERS_SQL = """
SELECT booking_id, count(*) AS rows,
       count(DISTINCT TRY_CAST(replace(created_at, 'Z', '') AS TIMESTAMP)) AS versions,
       coalesce(bool_or(payment_status = 'Success'), false) AS succeeded
FROM shop_orders
GROUP BY 1
HAVING count(*) > 1
"""

PAYMENT_RETRY_RECOVERY_SQL = """
WITH r AS (
  SELECT booking_id, payment_method, payment_status,
         TRY_CAST(replace(created_at, 'Z', '') AS TIMESTAMP) AS ts
  FROM shop_orders
), first_failure AS (
  SELECT DISTINCT ON (booking_id) booking_id, payment_method, ts
  FROM r WHERE payment_status = 'Failed'
  ORDER BY booking_id, ts NULLS LAST, payment_method NULLS LAST
), flagged AS (
  SELECT f.payment_method,
         EXISTS (SELECT 1 FROM r AS s WHERE s.booking_id = f.booking_id
                 AND s.payment_status = 'Success' AND s.ts > f.ts) AS recovered
  FROM first_failure AS f
)
SELECT payment_method, count(*) AS failed_bookings,
       count(*) FILTER (WHERE recovered) AS recovered_bookings,
       count(*) FILTER (WHERE recovered) / count(*) AS recovery_rate
FROM flagged GROUP BY 1
"""

ORDER_KEYS_SQL = """
SELECT row_number() OVER (
         ORDER BY TRY_CAST(replace(created_at, 'Z', '') AS TIMESTAMP) NULLS FIRST,
                  booking_id NULLS FIRST, CAST(customer_id AS VARCHAR) NULLS FIRST,
                  session_id NULLS FIRST, product_metadata NULLS FIRST,
                  payment_method NULLS FIRST, payment_status NULLS FIRST,
                  promo_amount NULLS FIRST, promo_code NULLS FIRST, shipment_fee NULLS FIRST,
                  shipment_date_limit NULLS FIRST, shipment_location_lat NULLS FIRST,
                  shipment_location_long NULLS FIRST, total_amount NULLS FIRST) AS order_key,
       booking_id, TRY_CAST(replace(created_at, 'Z', '') AS TIMESTAMP) AS created_at
FROM shop_orders
"""

ORDER_TOTAL_MISMATCH_SQL = """
SELECT booking_id, created_at_ts AS created_at, total AS total_amount,
       value + fee - promo AS expected_amount, total - (value + fee - promo) AS difference
FROM (
  SELECT booking_id, any_value(created_at) AS created_at_ts,
         any_value(total_amount) AS total, any_value(shipment_fee) AS fee,
         any_value(promo_amount) AS promo, sum(quantity * item_price) AS value,
         bool_and(quantity IS NOT NULL AND item_price IS NOT NULL) AS complete
  FROM ({lines}) AS l
  GROUP BY booking_id, created_at_text
) AS o
WHERE complete AND total IS NOT NULL AND fee IS NOT NULL AND promo IS NOT NULL
  AND total <> value + fee - promo
"""

BASKET_SIZE_HISTOGRAM_SQL = """
SELECT CAST(n AS INTEGER) AS basket_size, count(*) AS orders
FROM (SELECT booking_id, created_at_text, count(*) AS n FROM ({lines}) AS l
      GROUP BY 1, 2) AS s
GROUP BY 1
"""

ORDER_TOTAL_MISMATCH_SQL = ORDER_TOTAL_MISMATCH_SQL.format(lines=DISTINCT_ORDER_LINES_SQL)
BASKET_SIZE_HISTOGRAM_SQL = BASKET_SIZE_HISTOGRAM_SQL.format(lines=DISTINCT_ORDER_LINES_SQL)
