"""Gold marts: customer ranking and product sales.

Both marts keep line-weighted measures on purpose: an order's ``total_amount`` is copied onto
every line of its basket and then summed, so an order of 500 with two lines adds 1,000 to its
customer's spend and 500 to each product's revenue, and order counts count lines. The
order-level alternatives live in :mod:`emporium.plans.customers` and
:mod:`emporium.plans.products`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.operators.ranking import dense_rank_by, top_k
from emporium.plans.silver import CLEAN_PRODUCTS_SQL, ORDER_LINES_SQL

SUCCESS = "Success"

CUSTOMER_RANK_COLUMNS = [
    "customer_id", "name", "gender", "birthdate", "home_location", "home_country",
    "home_location_lat", "home_location_long", "total_orders", "total_spent", "avg_ticket",
    "first_purchase_date", "last_purchase_date", "customer_lifetime_days",
    "customer_rank_by_revenue",
]

PRODUCT_SALES_COLUMNS = [
    "product_id", "product", "total_quantity_sold", "total_revenue", "total_orders", "gender",
    "category", "sub_category", "article_type",
]


def is_success(status: str | Column = "payment_status") -> Column:
    """Payment succeeded: the status is exactly 'Success' (case-sensitive).

    A plain equality, so a filter on it reaches the Parquet scan; it is NULL for a NULL
    status, which filters and CASE treat as not matching. Use :func:`succeeded` where the
    result is negated or combined.
    """
    col = F.col(status) if isinstance(status, str) else status
    return col == F.lit(SUCCESS)


def succeeded(status: str | Column = "payment_status") -> Column:
    """Like :func:`is_success` but false, never NULL, for a NULL status."""
    return F.coalesce(is_success(status), F.lit(False))


def _as_of(as_of: dt.date | str | None) -> Column:
    return F.current_date() if as_of is None else F.lit(str(as_of)).cast("date")


def customer_line_measures(lines: DataFrame) -> DataFrame:
    """Per customer id: counted lines, spend, average ticket, first and last purchase.

    Aggregating the lines before joining the customers shrinks the fact side to one row per
    customer, with map-side partial aggregation taking care of very active customers. Failed
    lines add 0 to the spend, so the spend is NULL only when every line succeeded and had a
    NULL amount.
    """
    return lines.groupBy("customer_id").agg(
        *_line_aggregates(), F.avg(_ticket()).alias("avg_ticket"),
        F.lit(True).alias("_has_lines"))


def _ticket() -> Column:
    return F.when(is_success(), F.col("total_amount"))


def _line_aggregates() -> list[Column]:
    ok = is_success()
    return [
        F.count(F.when(ok, F.lit(1))).alias("total_orders"),
        F.sum(F.when(ok, F.col("total_amount")).otherwise(F.lit(0.0))).alias("total_spent"),
        F.min(F.when(ok, F.col("created_at"))).alias("first_purchase_date"),
        F.max(F.when(ok, F.col("created_at"))).alias("last_purchase_date"),
    ]


def customer_line_sums(lines: DataFrame) -> DataFrame:
    """:func:`customer_line_measures` in a form that can be added up over several sets of lines."""
    return lines.groupBy("customer_id").agg(
        *_line_aggregates(), F.sum(_ticket()).alias("ticket_sum"),
        F.count(_ticket()).alias("tickets"))


def added_customer_sums(sums: DataFrame) -> DataFrame:
    """One row per customer from several rows of :func:`customer_line_sums`."""
    return sums.groupBy("customer_id").agg(
        *(F.sum(name).alias(name) for name in ("total_orders", "total_spent")),
        F.min("first_purchase_date").alias("first_purchase_date"),
        F.max("last_purchase_date").alias("last_purchase_date"),
        *(F.sum(name).alias(name) for name in ("ticket_sum", "tickets")))


def measures_from_sums(sums: DataFrame) -> DataFrame:
    """:func:`customer_line_measures` of all lines that went into the sums."""
    return sums.withColumns({"avg_ticket": F.try_divide("ticket_sum", "tickets"),
                             "_has_lines": F.lit(True)}).drop("ticket_sum", "tickets")


def with_line_measures(customers: DataFrame, measures: DataFrame) -> DataFrame:
    """Customers with their :func:`customer_line_measures`, 0 orders and 0.0 spend without any."""
    return customers.join(measures, "customer_id", "left").withColumns({
        "total_orders": F.coalesce(F.col("total_orders"), F.lit(0).cast("bigint")),
        "total_spent": F.when(F.col("_has_lines").isNull(), F.lit(0.0)).otherwise(
            F.col("total_spent")),
    }).drop("_has_lines")


def customer_measures(customers: DataFrame, lines: DataFrame,
                      as_of: dt.date | str | None = None) -> DataFrame:
    """Every clean customer with line-weighted success measures.

    ``customers`` must hold one row per ``customer_id`` (as :func:`clean_customers` gives).
    Customers without any line get 0 orders and 0.0 spend; lifetime runs from the join date to
    ``as_of`` (today when None).
    """
    return _with_lifetime(with_line_measures(customers, customer_line_measures(lines)), as_of)


def _with_lifetime(customers: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    return customers.withColumn("customer_lifetime_days",
                                F.datediff(_as_of(as_of), F.col("first_join_date")))


def customer_rank(customers: DataFrame, lines: DataFrame,
                  as_of: dt.date | str | None = None) -> DataFrame:
    """:func:`customer_measures` with a dense spend rank, highest first, NULL last."""
    return customer_rank_from(customers, customer_line_measures(lines), as_of)


def customer_rank_from(customers: DataFrame, measures: DataFrame,
                       as_of: dt.date | str | None = None) -> DataFrame:
    """:func:`customer_rank` from measures per customer instead of lines."""
    rows = _with_lifetime(with_line_measures(customers, measures), as_of).select(
        *(name for name in CUSTOMER_RANK_COLUMNS if name != "customer_rank_by_revenue"))
    return dense_rank_by(rows, "total_spent", "customer_rank_by_revenue").select(
        *CUSTOMER_RANK_COLUMNS)


def product_line_sums(lines: DataFrame) -> DataFrame:
    """Units, line-weighted revenue and number of successful lines per product id."""
    return lines.where(is_success()).groupBy("product_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("total_amount").alias("revenue"),
        F.count(F.lit(1)).alias("lines"))


def added_product_sums(sums: DataFrame) -> DataFrame:
    """One row per product id from several rows of :func:`product_line_sums`."""
    return sums.groupBy("product_id").agg(
        *(F.sum(name).alias(name) for name in ("quantity", "revenue", "lines")))


def product_sales(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Units, line-weighted revenue and line count per product over successful lines.

    Every successful line pairs with each catalogue row of its ``product_id``, and the pairs
    are grouped by the product's labels. Summing the lines per id first and then the joined
    partial sums per label set gives the same totals (an id listed twice still counts its
    lines twice), while the join only sees one row per sold id.
    """
    return product_sales_from(products, product_line_sums(lines))


def product_sales_from(products: DataFrame, sums: DataFrame) -> DataFrame:
    """:func:`product_sales` from sums per product id instead of lines."""
    keys = ["product_id", "product_display_name", "gender", "master_category", "sub_category",
            "article_type"]
    paired = products.select(*keys).join(sums, "product_id", "inner")
    grouped = paired.groupBy(*keys).agg(
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("lines").alias("total_orders"),
    )
    return grouped.select(
        "product_id", F.col("product_display_name").alias("product"), "total_quantity_sold",
        "total_revenue", "total_orders", "gender", F.col("master_category").alias("category"),
        "sub_category", "article_type")


def top_customers(ranking: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` highest-spending customers of a ranking, position 1 to k."""
    order = [F.desc_nulls_last("total_spent"), F.asc("customer_id")]
    head = top_k(ranking, k, order)
    return head.select(F.col("position").cast("int"), "customer_id", "name", "total_orders",
                       "total_spent", "customer_rank_by_revenue")


def top_products(sales: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best-selling products by units, position 1 to k."""
    order = [F.desc_nulls_last("total_quantity_sold"), F.asc_nulls_last("product_id")] + [
        F.asc_nulls_last(c) for c in ["product", "gender", "category", "sub_category",
                                      "article_type"]]
    head = top_k(sales, k, order)
    return head.select(F.col("position").cast("int"), "product_id", "product",
                       "total_quantity_sold", "total_revenue", "total_orders")


# Reference SQL (DuckDB) over the raw export tables, used to test the marts above. -------------

PRODUCT_SALES_SQL = """
SELECT p.product_id, p.product_display_name AS product,
       CAST(sum(l.quantity) AS BIGINT) AS total_quantity_sold,
       sum(l.total_amount) AS total_revenue, count(*) AS total_orders, p.gender,
       p.master_category AS category, p.sub_category, p.article_type
FROM ({lines}) AS l JOIN ({products}) AS p ON l.product_id = p.product_id
WHERE l.payment_status = 'Success'
GROUP BY p.product_id, p.product_display_name, p.gender, p.master_category, p.sub_category,
         p.article_type
""".format(products=CLEAN_PRODUCTS_SQL, lines=ORDER_LINES_SQL)

TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER o AS INTEGER) AS position, product_id, product,
       total_quantity_sold, total_revenue, total_orders
FROM ({PRODUCT_SALES_SQL}) AS s
WINDOW o AS (ORDER BY total_quantity_sold DESC NULLS LAST, product_id NULLS LAST,
             product NULLS LAST, gender NULLS LAST, category NULLS LAST,
             sub_category NULLS LAST, article_type NULLS LAST)
QUALIFY row_number() OVER o <= 50
"""
