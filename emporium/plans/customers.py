"""Customer reports: order-level ranking, segments, cohorts, intervals and identities."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.casting import cast_columns, to_number
from emporium.functions.geo import haversine_km
from emporium.functions.timeparts import (MICROS_PER_DAY, month_index,
                                          parse_instant, utc_date, utc_month, whole_years)
from emporium.operators.graph import connected_components
from emporium.operators.ranking import count_below, dense_rank_by, top_k_per_group
from emporium.operators.scan import running_by_key
from emporium.plans.marts import is_success, succeeded
from emporium.plans.orders import (DISTINCT_ORDERS_SQL, distinct_orders,
                                    successful_orders)
from emporium.plans.silver import CUSTOMER_TYPES
from emporium.session import materialize


def _date(value: dt.date | str) -> F.Column:
    return F.lit(str(value)).cast("date")


def _int_customer(df: DataFrame) -> DataFrame:
    return df.withColumn("customer_id", F.col("customer_id").try_cast("int"))


def customer_order_measures(raw_orders: DataFrame) -> DataFrame:
    """Per customer id over successful orders: order count, spend, mean ticket, last order."""
    return successful_orders(raw_orders).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("amount").alias("_spent"),
        F.avg("amount").alias("avg_ticket"),
        F.max("created_ts").alias("last_order"),
    )


def customer_rank_per_order(customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Ranking with each successful order counted once (the corrected measures)."""
    measures = _int_customer(customer_order_measures(raw_orders))
    joined = customers.select("customer_id").join(measures, "customer_id", "left").select(
        "customer_id",
        F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"),
        F.coalesce("_spent", F.lit(0.0)).alias("total_spent"),
        "avg_ticket")
    ranked = dense_rank_by(joined, "total_spent", "customer_rank_by_revenue")
    return ranked.select("customer_id", "total_orders", "total_spent", "avg_ticket",
                         "customer_rank_by_revenue")


def customer_traits(raw_customers: DataFrame, *columns: str) -> DataFrame:
    """One row per customer id with the smallest combination of ``columns`` among its records, NULL last.

    Conflicting records of a customer so give the same report on every run.
    """
    typed = cast_columns(raw_customers.select("customer_id", *columns), {
        name: CUSTOMER_TYPES[name] for name in ("customer_id", *columns) if name in CUSTOMER_TYPES})
    order = [part for name in columns for part in (F.col(name).isNull(), F.col(name))]
    smallest = typed.groupBy("customer_id").agg(F.min(F.struct(*order)).alias("_traits"))
    return smallest.select("customer_id", *(F.col("_traits")[name].alias(name)
                                            for name in columns))


def sales_by_province(ranking: DataFrame) -> DataFrame:
    """Customers, buyers and line-weighted spend per country and province."""
    return ranking.groupBy("home_country", "home_location").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("total_orders") > 0, F.lit(1))).alias("buyers"),
        F.sum("total_spent").alias("total_spent"),
    )


def sales_by_device(customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Successful orders, revenue and buyers per device type of the buyer.

    Orders are summed per customer before the join, so the join sees one row per buyer and a
    very active customer adds no skew.
    """
    per_customer = _int_customer(successful_orders(raw_orders).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("amount").alias("_revenue")))
    joined = per_customer.join(customers.select("customer_id", "device_type"), "customer_id")
    return joined.groupBy("device_type").agg(
        F.sum("_orders").alias("orders"), F.sum("_revenue").alias("revenue"),
        F.count_distinct("customer_id").alias("buyers"))


AGE_BANDS = [(18, "under 18"), (25, "18-24"), (35, "25-34"), (45, "35-44"), (55, "45-54")]


def age_band(age: F.Column) -> F.Column:
    """Age band label of a whole-year age; 'unknown' when the age is NULL."""
    expr = F.when(age.isNull(), F.lit("unknown"))
    for upper, label in AGE_BANDS:
        expr = expr.when(age < upper, F.lit(label))
    return expr.otherwise(F.lit("55+"))


def sales_by_age_band(customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Successful orders, revenue and buyers by age at ordering and gender.

    Orders are first summed per customer and UTC day, which bounds a heavy buyer's rows by
    the number of days before the join.
    """
    per_day = _int_customer(successful_orders(raw_orders).groupBy(
        "customer_id", utc_date("created_ts").alias("_day")).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("amount").alias("_revenue")))
    joined = per_day.join(customers.select("customer_id", "birthdate", "gender"), "customer_id")
    banded = joined.withColumn("age_band", age_band(whole_years("birthdate", "_day")))
    return banded.groupBy("age_band", "gender").agg(
        F.sum("_orders").alias("orders"), F.sum("_revenue").alias("revenue"),
        F.count_distinct("customer_id").alias("buyers"))


def cohort_retention(raw_orders: DataFrame) -> DataFrame:
    """Active buyers per first-purchase month cohort and months since it.

    Successful rows shrink to distinct (buyer, month) pairs before any shuffle; a window per
    buyer (at most one row per month) finds the cohort, and a cohort's size is its count at
    offset 0, since every buyer is active in its first month.
    """
    active = raw_orders.where(is_success()).select(
        "customer_id", utc_month(parse_instant("created_at")).alias("_month")).distinct()
    dated = active.withColumn(
        "cohort_month", F.min("_month").over(Window.partitionBy("customer_id")))
    offsets = dated.withColumn(
        "month_offset", (month_index("_month") - month_index("cohort_month")).cast("int"))
    counts = offsets.groupBy("cohort_month", "month_offset").agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.where(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_customers", "cohort_size")


def lapsed_customers(customers: DataFrame, raw_orders: DataFrame, as_of: dt.date | str,
                     days: int = 180) -> DataFrame:
    """Clean customers whose latest successful purchase is before midnight UTC starting the
    day ``days`` days before ``as_of``."""
    last = _int_customer(raw_orders.where(is_success()).groupBy("customer_id").agg(
        F.max(parse_instant("created_at")).alias("last_purchase_date")))
    known = last.join(customers.select("customer_id"), "customer_id", "left_semi")
    cutoff_micros = F.unix_date(F.date_sub(_date(as_of), days)).cast("long") * F.lit(
        MICROS_PER_DAY)
    lapsed = known.where(F.unix_micros("last_purchase_date") < cutoff_micros)
    return lapsed.select("customer_id", "last_purchase_date",
                         F.datediff(_date(as_of), utc_date("last_purchase_date")).alias(
                             "days_since"))


def customer_rfm_segments(raw_orders: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Recency, frequency and spend scores 1-5 relative to all buyers.

    A score is 1 + floor(5 * L / N): L counts buyers with strictly smaller frequency or spend
    (strictly larger recency), N counts all buyers. Each count comes from one range-sorted
    pass (:func:`count_below`), never from a single-partition window or a join on the value,
    so the many buyers sharing a frequency of one cause no skew.
    """
    buyers = successful_orders(raw_orders).groupBy("customer_id").agg(
        F.datediff(_date(as_of), utc_date(F.max("created_ts"))).alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(F.coalesce("amount", F.lit(0.0))).alias("monetary"))
    buyers = materialize(buyers)
    total = buyers.count()
    if total == 0:
        return buyers.select("customer_id", "recency_days", "frequency", "monetary",
                             *[F.lit(None).cast("int").alias(c)
                               for c in ("r_score", "f_score", "m_score")],
                             F.lit(None).cast("string").alias("segment"))
    scored = count_below(buyers, "frequency", "_f_below")
    scored = count_below(scored, "monetary", "_m_below")
    scored = count_below(scored, "recency_days", "_r_above", descending=True)

    def score(column: str) -> F.Column:
        return (F.lit(1) + F.floor(F.lit(5) * F.col(column) / F.lit(total))).cast("int")

    scored = scored.withColumns({
        "r_score": score("_r_above"), "f_score": score("_f_below"), "m_score": score("_m_below")})
    return scored.select(
        "customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("segment"))


def _ordered_success(raw_orders: DataFrame) -> DataFrame:
    return successful_orders(raw_orders).select(
        "customer_id", "booking_id", F.col("created_ts").alias("created_at"),
        F.coalesce("amount", F.lit(0.0)).alias("_amount"),
        F.unix_micros("created_ts").alias("_micros"))


def customer_running_spend(raw_orders: DataFrame) -> DataFrame:
    """Each successful order's position within its buyer and the buyer's spend so far.

    Uses the distributed per-key scan, so the heaviest buyer is split like any other.
    """
    scanned = running_by_key(_ordered_success(raw_orders), "customer_id",
                             ["created_at", "booking_id"], "_amount", "_micros")
    return scanned.select("customer_id", "booking_id", "created_at",
                          F.col("seq").cast("int").alias("order_number"),
                          F.col("running_sum").alias("running_spend"))


def purchase_intervals(raw_orders: DataFrame) -> DataFrame:
    """Per repeat buyer: orders, and mean and longest gap in days between successive orders."""
    scanned = running_by_key(_ordered_success(raw_orders), "customer_id",
                             ["created_at", "booking_id"], "_amount", "_micros")
    gaps = scanned.withColumn("_gap", (F.col("_micros") - F.col("previous_mark")) / F.lit(
        float(MICROS_PER_DAY)))
    per_buyer = gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("_gap").alias("mean_gap_days"),
        F.max("_gap").alias("max_gap_days"))
    return per_buyer.where(F.col("orders") >= 2)


def new_vs_returning_revenue(raw_orders: DataFrame) -> DataFrame:
    """Per UTC month: orders, buyers and revenue of first-time versus returning buyers.

    Orders are summed per (buyer, month) first; each buyer then has one row per active month,
    so finding its first month is a small per-buyer window.
    """
    monthly = successful_orders(raw_orders).groupBy(
        "customer_id", utc_month("created_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("amount").alias("_revenue"))
    first = monthly.withColumn("_first", F.min("month").over(Window.partitionBy("customer_id")))
    typed = first.withColumn(
        "buyer_type", F.when(F.col("month") == F.col("_first"), F.lit("new")).otherwise(
            F.lit("returning")))
    return typed.groupBy("month", "buyer_type").agg(
        F.sum("_orders").alias("orders"), F.count(F.lit(1)).alias("buyers"),
        F.coalesce(F.sum("_revenue"), F.lit(0.0)).alias("revenue"))


def _coordinate(column: str) -> F.Column:
    value = F.col(column).cast("double") if column.startswith("home") else to_number(column)
    return F.when(~F.isnan(value), value)


def shipment_distance(customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Great-circle km between each order's delivery point and its buyer's home."""
    orders = _int_customer(distinct_orders(raw_orders).select(
        "booking_id", "created_at", "customer_id", "shipment_location_lat",
        "shipment_location_long"))
    homes = customers.select("customer_id", "home_location_lat", "home_location_long")
    joined = orders.join(homes, "customer_id")
    return joined.select(
        "booking_id", parse_instant("created_at").alias("created_at"), "customer_id",
        haversine_km(_coordinate("home_location_lat"), _coordinate("home_location_long"),
                     _coordinate("shipment_location_lat"),
                     _coordinate("shipment_location_long")).alias("distance_km"))


def customers_without_orders(customers: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Clean customers with no successful order, and whether they attempted one that
    failed. The customer ranking keeps them with zero spend; this lists them."""
    attempts = _int_customer(raw_orders.groupBy("customer_id").agg(
        F.bool_or(succeeded()).alias("_bought"), F.lit(True).alias("_tried")))
    joined = customers.join(attempts, "customer_id", "left").where(
        ~F.coalesce("_bought", F.lit(False)))
    return joined.select("customer_id", "name", "home_location", "first_join_date",
                         F.coalesce("_tried", F.lit(False)).alias("attempted_order"))


def customer_identity_clusters(raw_customers: DataFrame) -> DataFrame:
    """Accounts linked through a shared device id or (lower-cased) email, as clusters.

    Each account links to its device and email tokens rather than to every other account
    holding them, so a device shared by many accounts costs one edge per account.
    """
    tokens = raw_customers.select(
        "customer_id",
        F.explode(F.array(
            F.when(F.col("device_id").isNotNull(), F.concat(F.lit("d:"), F.col("device_id"))),
            F.when(F.col("email").isNotNull(), F.concat(F.lit("e:"), F.lower("email"))),
        )).alias("token")).where(F.col("token").isNotNull())
    nodes = raw_customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    labels = connected_components(nodes, tokens.where(F.col("customer_id").isNotNull()),
                                  "customer_id", "token")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size")


def customer_versions(raw_customers: DataFrame) -> DataFrame:
    """Customer ids exported with conflicting rows and the columns that differ.

    One grouping by id computes the row count, the distinct-row count (one distinct aggregate,
    planned as two exchanges) and, per column, whether its values disagree.
    """
    columns = [c for c in raw_customers.columns if c != "customer_id"]

    def differs(c: str) -> F.Column:
        some_null = F.count(F.lit(1)) > F.count(c)
        some_value = F.count(c) > 0
        return (F.min(c) != F.max(c)) | (some_null & some_value)

    per_id = raw_customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*columns)).alias("versions"),
        *[F.coalesce(differs(c), F.lit(False)).alias(f"_d_{c}") for c in columns])
    names = F.filter(F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in columns]),
                     lambda x: x.isNotNull())
    return per_id.where(F.col("versions") > 1).select(
        "customer_id", "rows", "versions", names.alias("differing_columns"))


def customer_favourite_category(category_lines: DataFrame) -> DataFrame:
    """Each buyer's category with the most units (NULL units count 0); ties go to the first
    category as exact text, NULL last."""
    units = category_lines.groupBy("customer_id", "category").agg(
        F.sum(F.coalesce("quantity", F.lit(0))).alias("units"))
    top = top_k_per_group(units, ["customer_id"], 1,
                          [F.desc("units"), F.asc_nulls_last("category")], "_pos")
    return top.select("customer_id", "category", "units")


def customer_profile(customers: DataFrame, per_order: DataFrame, favourite: DataFrame,
                     segments: DataFrame, clusters: DataFrame) -> DataFrame:
    """One wide row per clean customer from the customer reports, joined on the id."""
    base = customers.select("customer_id", "name", "home_location")
    joined = (base
              .join(per_order.select("customer_id", "total_orders", "total_spent"),
                    "customer_id", "left")
              .join(favourite.select("customer_id",
                                     F.col("category").alias("favourite_category")),
                    "customer_id", "left")
              .join(_int_customer(segments.select("customer_id", "segment")), "customer_id",
                    "left")
              .join(_int_customer(clusters.select("customer_id", "cluster_id")), "customer_id",
                    "left"))
    return joined.select("customer_id", "name", "home_location", "total_orders", "total_spent",
                         "favourite_category", "segment", "cluster_id")


# Reference SQL (DuckDB) over the raw export tables, used to test the reports above. -----------

_CLEAN_IDS = "SELECT DISTINCT TRY_CAST(customer_id AS INTEGER) AS customer_id FROM shop_customers"

CUSTOMER_RANK_PER_ORDER_SQL = f"""
WITH m AS (
  SELECT TRY_CAST(customer_id AS INTEGER) AS customer_id, count(*) AS n, sum(amount) AS spent,
         avg(amount) AS avg_ticket
  FROM ({DISTINCT_ORDERS_SQL}) AS o WHERE ok GROUP BY 1
), j AS (
  SELECT c.customer_id, coalesce(m.n, 0) AS total_orders, coalesce(m.spent, 0.0) AS total_spent,
         m.avg_ticket
  FROM ({_CLEAN_IDS}) AS c LEFT JOIN m USING (customer_id)
)
SELECT customer_id, total_orders, total_spent, avg_ticket,
       CAST(dense_rank() OVER (ORDER BY total_spent DESC NULLS LAST) AS INTEGER)
         AS customer_rank_by_revenue
FROM j
"""

_SUCCESS_MONTHS = """
SELECT DISTINCT customer_id,
       CAST(date_trunc('month', CAST(TRY_CAST(replace(created_at, 'Z', '') AS TIMESTAMP) AS DATE))
            AS DATE) AS m
FROM shop_orders WHERE payment_status = 'Success'
"""

COHORT_RETENTION_SQL = f"""
WITH a AS ({_SUCCESS_MONTHS}),
c AS (SELECT customer_id, min(m) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS month_offset,
       count(*) AS active_customers, any_value(s.cohort_size) AS cohort_size
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY 1, 2
"""

# Checked with the activity date 2022-08-01.
LAPSED_CUSTOMERS_SQL = f"""
WITH l AS (
  SELECT TRY_CAST(customer_id AS INTEGER) AS customer_id,
         max(TRY_CAST(replace(created_at, 'Z', '') AS TIMESTAMP)) AS last_purchase_date
  FROM shop_orders WHERE payment_status = 'Success' GROUP BY 1
)
SELECT l.customer_id, l.last_purchase_date,
       CAST(date_diff('day', CAST(l.last_purchase_date AS DATE), DATE '2022-08-01') AS INTEGER)
         AS days_since
FROM l JOIN ({_CLEAN_IDS}) AS c USING (customer_id)
WHERE l.last_purchase_date < CAST(DATE '2022-08-01' - 180 AS TIMESTAMP)
"""

# Checked with the activity date 2022-08-01.
CUSTOMER_RFM_SEGMENTS_SQL = f"""
WITH b AS (
  SELECT customer_id,
         CAST(date_diff('day', CAST(max(created_ts) AS DATE), DATE '2022-08-01') AS INTEGER)
           AS recency_days,
         count(*) AS frequency, sum(coalesce(amount, 0.0)) AS monetary
  FROM ({DISTINCT_ORDERS_SQL}) AS o WHERE ok GROUP BY 1
), s AS (
  SELECT *,
    CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / (SELECT count(*) FROM b))
         AS INTEGER) AS r_score,
    CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / (SELECT count(*) FROM b))
         AS INTEGER) AS f_score,
    CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / (SELECT count(*) FROM b))
         AS INTEGER) AS m_score
  FROM b
)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR)
         AS segment
FROM s
"""

CUSTOMER_RUNNING_SPEND_SQL = f"""
SELECT customer_id, booking_id, created_ts AS created_at,
       CAST(row_number() OVER w AS INTEGER) AS order_number,
       sum(coalesce(amount, 0.0)) OVER w AS running_spend
FROM ({DISTINCT_ORDERS_SQL}) AS o
WHERE ok
WINDOW w AS (PARTITION BY customer_id ORDER BY created_ts, booking_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

PURCHASE_INTERVALS_SQL = f"""
SELECT customer_id, count(*) AS orders, avg(gap) AS mean_gap_days, max(gap) AS max_gap_days
FROM (
  SELECT customer_id,
         (epoch_us(created_ts) - epoch_us(lag(created_ts) OVER (
            PARTITION BY customer_id ORDER BY created_ts, booking_id))) / 86400000000.0 AS gap
  FROM ({DISTINCT_ORDERS_SQL}) AS o WHERE ok
) AS g
GROUP BY 1
HAVING count(*) >= 2
"""

NEW_VS_RETURNING_REVENUE_SQL = f"""
WITH o AS (
  SELECT customer_id, CAST(date_trunc('month', CAST(created_ts AS DATE)) AS DATE) AS month,
         amount
  FROM ({DISTINCT_ORDERS_SQL}) AS d WHERE ok
), f AS (SELECT customer_id, min(month) AS first FROM o GROUP BY 1)
SELECT month, CASE WHEN month = first THEN 'new' ELSE 'returning' END AS buyer_type,
       count(*) AS orders, count(DISTINCT customer_id) AS buyers,
       coalesce(sum(amount), 0.0) AS revenue
FROM o JOIN f USING (customer_id)
GROUP BY 1, 2
"""

_VERSION_COLUMNS = ["first_name", "last_name", "username", "email", "gender", "birthdate",
                    "device_type", "device_id", "device_version", "home_location_lat",
                    "home_location_long", "home_location", "home_country", "first_join_date"]

CUSTOMER_VERSIONS_SQL = """
SELECT customer_id, count(*) AS rows,
       count(DISTINCT struct_pack({columns})) AS versions,
       list_filter([{flags}], lambda x: x IS NOT NULL) AS differing_columns
FROM shop_customers
GROUP BY 1
HAVING count(DISTINCT struct_pack({columns})) > 1
""".format(
    columns=", ".join(f"{c} := {c}" for c in _VERSION_COLUMNS),
    flags=", ".join(
        f"CASE WHEN count(DISTINCT {c}) + CAST(count(*) > count({c}) AS INTEGER) > 1 "
        f"THEN '{c}' END" for c in _VERSION_COLUMNS))

# Connected components by reachability over accounts sharing a device id or lower-cased email.
CUSTOMER_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE tokens AS (
  SELECT customer_id, 'd:' || device_id AS token FROM shop_customers WHERE device_id IS NOT NULL
  UNION
  SELECT customer_id, 'e:' || lower(email) FROM shop_customers WHERE email IS NOT NULL
), links AS (
  SELECT DISTINCT a.customer_id AS a, b.customer_id AS b
  FROM tokens AS a JOIN tokens AS b ON a.token = b.token
), reach(a, b) AS (
  SELECT DISTINCT customer_id, customer_id FROM shop_customers WHERE customer_id IS NOT NULL
  UNION
  SELECT r.a, l.b FROM reach AS r JOIN links AS l ON r.b = l.a
), cluster AS (
  SELECT a AS customer_id, min(b) AS cluster_id FROM reach GROUP BY 1
)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM cluster
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
WITH c AS (
  SELECT DISTINCT ON (TRY_CAST(customer_id AS INTEGER)) TRY_CAST(customer_id AS INTEGER)
         AS customer_id
  FROM shop_customers
), a AS (
  SELECT TRY_CAST(customer_id AS INTEGER) AS customer_id,
         coalesce(bool_or(payment_status = 'Success'), false) AS bought
  FROM shop_orders GROUP BY 1
)
SELECT c.customer_id, a.customer_id IS NOT NULL AS attempted_order
FROM c LEFT JOIN a USING (customer_id)
WHERE NOT coalesce(a.bought, false)
"""
