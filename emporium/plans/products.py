"""Product reports: order-level sales, categories, prices and baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.baskets import parse_basket
from emporium.functions.timeparts import utc_month
from emporium.operators import itemsets
from emporium.operators.ranking import top_k_per_group
from emporium.plans.marts import is_success
from emporium.plans.orders import distinct_orders
from emporium.plans.silver import (CLEAN_PRODUCTS_SQL, DISTINCT_ORDER_LINES_SQL, ORDER_LINES_SQL,
                                    line_items)
from emporium.session import materialize

ORDER_KEY = ["booking_id", "created_at"]


def distinct_order_lines(raw_orders: DataFrame) -> DataFrame:
    """Order lines of each distinct order (the lines of one of its rows)."""
    return line_items(distinct_orders(raw_orders))


def catalogue_lines(raw_orders: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Lines of successful distinct orders whose product id is in the catalogue."""
    ids = raw_products.select(F.col("id").alias("product_id")).where(
        F.col("product_id").isNotNull())
    lines = distinct_order_lines(raw_orders.where(is_success()))
    return lines.join(ids, lines["product_id"] == ids["product_id"], "left_semi")


def _line_value() -> Column:
    return F.col("quantity").cast("double") * F.col("item_price")


def _order_count() -> Column:
    return F.count_distinct(*[F.col(c) for c in ORDER_KEY])


def product_sales_line_value(lines: DataFrame) -> DataFrame:
    """Per product: units, revenue from item prices and distinct orders."""
    return lines.groupBy("product_id").agg(
        F.sum("quantity").alias("units"),
        F.sum(_line_value()).alias("line_revenue"),
        _order_count().alias("orders"),
    )


def _first_label(*columns: str) -> list[Column]:
    """Pieces of a struct that sorts by the columns with NULLs last."""
    parts: list[Column] = []
    for c in columns:
        parts += [F.col(c).isNull().alias(f"_{c}_missing"), F.col(c)]
    return parts


def product_labels(products: DataFrame, *columns: str) -> DataFrame:
    """One row per product id with the smallest label tuple among its catalogue rows (exact
    text order, NULLs last)."""
    picked = products.groupBy("product_id").agg(F.min(F.struct(*_first_label(*columns))).alias(
        "_label"))
    return picked.select("product_id", *[F.col(f"_label.{c}").alias(c) for c in columns])


def category_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Catalogue lines with the product's top category as ``category``."""
    labels = product_labels(products, "master_category").withColumnRenamed(
        "master_category", "category")
    return lines.join(labels, "product_id")


def category_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units, item revenue, orders and products sold per category and sub-category."""
    labels = product_labels(products, "master_category", "sub_category")
    joined = lines.join(labels, "product_id")
    return joined.groupBy(F.col("master_category").alias("category"), "sub_category").agg(
        F.sum("quantity").alias("units"),
        F.sum(_line_value()).alias("line_revenue"),
        _order_count().alias("orders"),
        F.count_distinct("product_id").alias("products_sold"),
    )


def monthly_category_sales(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units, item revenue and orders per UTC month and top category."""
    joined = category_lines(lines, products)
    return joined.groupBy(utc_month("created_at").alias("month"), "category").agg(
        F.sum("quantity").alias("units"),
        F.sum(_line_value()).alias("line_revenue"),
        _order_count().alias("orders"),
    )


def top_products_per_category(line_value: DataFrame, products: DataFrame,
                              k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by units within each top category."""
    labels = product_labels(products, "master_category").withColumnRenamed(
        "master_category", "category")
    joined = line_value.join(labels, "product_id")
    top = top_k_per_group(joined, ["category"], k,
                          [F.desc_nulls_last("units"), F.asc("product_id")])
    return top.select("category", F.col("position").cast("int"), "product_id", "units",
                      "line_revenue")


def product_price_range(raw_orders: DataFrame) -> DataFrame:
    """Per product: price range, mean, distinct prices, first and last sale, any status."""
    lines = distinct_order_lines(raw_orders).where(
        F.col("product_id").isNotNull() & F.col("item_price").isNotNull())
    return lines.groupBy("product_id").agg(
        F.min("item_price").alias("min_price"),
        F.max("item_price").alias("max_price"),
        F.avg("item_price").alias("avg_price"),
        F.count_distinct("item_price").alias("distinct_prices"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
    )


def unsold_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalogue rows whose product id has no successful order line: the listings that the
    product sales mart drops through its inner join."""
    sold = lines.where(is_success() & F.col("product_id").isNotNull()).select(
        "product_id").distinct()
    unsold = products.join(sold, "product_id", "left_anti")
    return unsold.select("product_id", "product_display_name", "master_category",
                         "sub_category")


# Baskets -------------------------------------------------------------------------------------

def baskets(raw_orders: DataFrame) -> DataFrame:
    """One row per successful distinct order with a non-empty set of product ids.

    The set is built from the order's own basket text, so no rows are gathered by a shuffle.
    """
    orders = distinct_orders(raw_orders.where(is_success()))
    ids = F.array_distinct(F.filter(
        F.transform(parse_basket("product_metadata"), lambda x: x.product_id.try_cast("int")),
        lambda x: x.isNotNull()))
    sets = orders.select(*ORDER_KEY, ids.alias("items"))
    return sets.where(F.size("items") > 0)


def basket_items(raw_orders: DataFrame) -> DataFrame:
    """Distinct ``(booking_id, created_at, product_id)`` of successful distinct orders.

    Exploding each basket's own set of ids gives distinct rows without a shuffle, and the
    rows stay partitioned by order, as the basket self-join needs them.
    """
    return baskets(raw_orders).select(*ORDER_KEY, F.explode("items").alias("product_id"))


def product_pairs(raw_orders: DataFrame, min_orders: int = 3) -> DataFrame:
    """Unordered product pairs bought together in at least ``min_orders`` baskets."""
    pairs = itemsets.pair_counts(basket_items(raw_orders), ORDER_KEY, "product_id", min_orders)
    return pairs.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                        F.col("baskets").alias("orders"))


def similar_products(raw_orders: DataFrame, k: int = 10) -> DataFrame:
    """For each product, the ``k`` products most often in the same basket."""
    pairs = itemsets.pair_counts(basket_items(raw_orders), ORDER_KEY, "product_id")
    both = pairs.select(F.col("item_a").alias("product_id"),
                        F.col("item_b").alias("similar_product_id"), "baskets").unionByName(
        pairs.select(F.col("item_b").alias("product_id"),
                     F.col("item_a").alias("similar_product_id"), "baskets"))
    top = top_k_per_group(both, ["product_id"], k,
                          [F.desc("baskets"), F.asc("similar_product_id")])
    return top.select("product_id", F.col("position").cast("int"), "similar_product_id",
                      F.col("baskets").alias("orders"))


# Minimum support of a frequent set: at least this many baskets, and at least this share.
MIN_SUPPORT_BASKETS = 5
MIN_SUPPORT_SHARE = 0.0002
MIN_CONFIDENCE = 0.05


def basket_model(raw_orders: DataFrame, min_confidence: float = MIN_CONFIDENCE):
    """FP-growth over the baskets with the shop's minimum support."""
    sets = materialize(baskets(raw_orders).select("items"))
    total = sets.count()
    min_count = itemsets.minimum_support(total, MIN_SUPPORT_SHARE, MIN_SUPPORT_BASKETS)
    return itemsets.fp_growth(sets, "items", min_count, total, min_confidence)


def frequent_itemsets(raw_orders: DataFrame) -> DataFrame:
    """All product sets in at least the minimum support of baskets."""
    return itemsets.frequent_itemsets(basket_model(raw_orders))


def association_rules(raw_orders: DataFrame) -> DataFrame:
    """Rules 'these products -> that one' with confidence at least 5%."""
    return itemsets.association_rules(basket_model(raw_orders))



# Reference SQL (DuckDB) over the raw export tables, used to test the reports above. -----------

_CATALOGUE_LINES = f"""
SELECT *, booking_id || '|' || created_at_text AS order_ref
FROM ({DISTINCT_ORDER_LINES_SQL}) AS l
WHERE payment_status = 'Success'
  AND product_id IN (SELECT id FROM shop_products WHERE id IS NOT NULL)
"""

PRODUCT_SALES_LINE_VALUE_SQL = f"""
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units,
       sum(quantity * item_price) AS line_revenue,
       count(DISTINCT order_ref) AS orders
FROM ({_CATALOGUE_LINES}) AS l
GROUP BY 1
"""

_PRODUCT_PAIR_LABEL = f"""
SELECT DISTINCT ON (product_id) product_id, master_category, sub_category
FROM ({CLEAN_PRODUCTS_SQL}) AS p
ORDER BY product_id, master_category NULLS LAST, sub_category NULLS LAST
"""

_PRODUCT_CATEGORY = f"""
SELECT product_id, min(master_category) AS category
FROM ({CLEAN_PRODUCTS_SQL}) AS p GROUP BY 1
"""

CATEGORY_SALES_SQL = f"""
SELECT master_category AS category, sub_category, CAST(sum(quantity) AS BIGINT) AS units,
       sum(quantity * item_price) AS line_revenue, count(DISTINCT order_ref) AS orders,
       count(DISTINCT product_id) AS products_sold
FROM ({_CATALOGUE_LINES}) AS l JOIN ({_PRODUCT_PAIR_LABEL}) AS p USING (product_id)
GROUP BY 1, 2
"""

MONTHLY_CATEGORY_SALES_SQL = f"""
SELECT CAST(date_trunc('month', CAST(created_at AS DATE)) AS DATE) AS month, category,
       CAST(sum(quantity) AS BIGINT) AS units, sum(quantity * item_price) AS line_revenue,
       count(DISTINCT order_ref) AS orders
FROM ({_CATALOGUE_LINES}) AS l JOIN ({_PRODUCT_CATEGORY}) AS p USING (product_id)
GROUP BY 1, 2
"""

CUSTOMER_FAVOURITE_CATEGORY_SQL = f"""
SELECT DISTINCT ON (customer_id) customer_id, category, units
FROM (SELECT customer_id, category, CAST(sum(coalesce(quantity, 0)) AS BIGINT) AS units
      FROM ({_CATALOGUE_LINES}) AS l JOIN ({_PRODUCT_CATEGORY}) AS p USING (product_id)
      GROUP BY 1, 2) AS u
ORDER BY customer_id, units DESC, category NULLS LAST
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category, CAST(position AS INTEGER) AS position, product_id, units, line_revenue
FROM (SELECT *, row_number() OVER (PARTITION BY category
                                   ORDER BY units DESC NULLS LAST, product_id) AS position
      FROM ({PRODUCT_SALES_LINE_VALUE_SQL}) AS v JOIN ({_PRODUCT_CATEGORY}) AS p
      USING (product_id)) AS r
WHERE position <= 5
"""

PRODUCT_PRICE_RANGE_SQL = f"""
SELECT product_id, min(item_price) AS min_price, max(item_price) AS max_price,
       avg(item_price) AS avg_price, count(DISTINCT item_price) AS distinct_prices,
       min(created_at) AS first_seen, max(created_at) AS last_seen
FROM ({DISTINCT_ORDER_LINES_SQL}) AS l
WHERE product_id IS NOT NULL AND item_price IS NOT NULL
GROUP BY 1
"""

_BASKET_ITEMS = f"""
SELECT DISTINCT booking_id || '|' || created_at_text AS order_ref, product_id
FROM ({DISTINCT_ORDER_LINES_SQL}) AS l
WHERE payment_status = 'Success' AND product_id IS NOT NULL
"""

_CO_COUNTS = f"""
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM ({_BASKET_ITEMS}) AS a JOIN ({_BASKET_ITEMS}) AS b
  ON a.order_ref = b.order_ref AND a.product_id < b.product_id
GROUP BY 1, 2
"""

PRODUCT_PAIRS_SQL = f"SELECT * FROM ({_CO_COUNTS}) AS c WHERE orders >= 3"

SIMILAR_PRODUCTS_SQL = f"""
SELECT product_id, CAST(position AS INTEGER) AS position, similar_product_id, orders
FROM (SELECT *, row_number() OVER (PARTITION BY product_id
                                   ORDER BY orders DESC, similar_product_id) AS position
      FROM (SELECT product_a AS product_id, product_b AS similar_product_id, orders
            FROM ({_CO_COUNTS}) AS c
            UNION ALL
            SELECT product_b, product_a, orders FROM ({_CO_COUNTS}) AS c) AS both_ways) AS r
WHERE position <= 10
"""

UNSOLD_PRODUCTS_SQL = f"""
SELECT product_id, product_display_name, master_category, sub_category
FROM ({CLEAN_PRODUCTS_SQL}) AS p
WHERE product_id IS NULL OR product_id NOT IN (
  SELECT product_id FROM ({ORDER_LINES_SQL}) AS l
  WHERE payment_status = 'Success' AND product_id IS NOT NULL)
"""
