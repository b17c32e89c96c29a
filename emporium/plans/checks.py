"""Data-quality reports over the raw exports and the cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators import quality
from emporium.plans.silver import (CLEAN_PRODUCTS_SQL, LINE_COLUMNS, ORDER_LINES_SQL,
                                    orders_without_lines)
from emporium.sources.exports import CUSTOMER_COLUMNS, ORDER_COLUMNS, PRODUCT_COLUMNS

VALID, FAILED = "valid", "failed"

# Order-line fields that must be present after cleaning (all but the key, the status and
# the promo code, which may legitimately be missing).
REQUIRED_LINE_FIELDS = [
    "customer_id", "booking_id", "session_id", "product_id", "quantity", "item_price",
    "payment_method", "promo_amount", "shipment_fee", "shipment_date_limit",
    "shipment_location_lat", "shipment_location_long", "total_amount", "created_at",
]

# Label columns the cleaning rules depend on, per table.
CUSTOMER_LABELS = ["gender", "device_type", "home_country"]
PRODUCT_LABELS = ["gender", "master_category", "sub_category", "article_type", "base_colour",
                  "season", "year", "usage"]
LINE_LABELS = ["payment_method", "payment_status"]

# Sub-category labels suspected to be synonyms, before and after the recode.
RAW_SYNONYM_LABELS = ["Skin", "Skin Care", "Perfumes", "Fragrance"]
CLEAN_SYNONYM_LABELS = ["Skin Care", "Fragrances"]


def null_profile(customers: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """NULL count of every column of the three raw exports."""
    return (quality.null_counts(customers, "shop_customers")
            .unionByName(quality.null_counts(products, "shop_products"))
            .unionByName(quality.null_counts(orders, "shop_orders")))


def required_field_nulls(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Missing product names and missing required order-line fields."""
    return (quality.null_counts(products, "products", ["product_display_name"])
            .unionByName(quality.null_counts(lines, "order_lines", REQUIRED_LINE_FIELDS)))


def duplicate_emails(raw_customers: DataFrame) -> DataFrame:
    """Email values (exact text, NULL one group) held by more than one customer id."""
    return quality.shared_values(raw_customers, "email", "customer_id")


def duplicate_product_ids(products: DataFrame) -> DataFrame:
    """Product ids listed in more than one cleaned catalogue row."""
    return quality.duplicate_keys(products, "product_id")


def email_case_check(raw_customers: DataFrame) -> DataFrame:
    """Distinct ``(customer_id, email)`` pairs whose email is not lower-case."""
    return quality.not_lower_case(raw_customers, "email").select(
        "customer_id", "email").distinct()


def negative_values(lines: DataFrame) -> DataFrame:
    """Order lines with a negative quantity or item price (zero and NULL pass)."""
    return lines.where((F.col("quantity") < 0) | (F.col("item_price") < 0)).select(
        "booking_id", "created_at", "customer_id", "product_id", "quantity", "item_price")


def label_domains(raw_customers: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct values of the label columns, as text, NULL included."""
    return (quality.value_domains(raw_customers, "customers", CUSTOMER_LABELS)
            .unionByName(quality.value_domains(products, "products", PRODUCT_LABELS))
            .unionByName(quality.value_domains(lines, "order_lines", LINE_LABELS)))


def label_drilldown(raw_products: DataFrame, products: DataFrame) -> DataFrame:
    """Products under the suspected synonym sub-categories, raw and after the recode."""
    raw = raw_products.where(F.col("subCategory").isin(*RAW_SYNONYM_LABELS)).select(
        F.lit("raw").alias("stage"), F.col("id").alias("product_id"),
        F.col("productDisplayName").alias("product_display_name"),
        F.col("subCategory").alias("sub_category"))
    clean = products.where(F.col("sub_category").isin(*CLEAN_SYNONYM_LABELS)).select(
        F.lit("clean").alias("stage"), F.col("product_id").cast("bigint"),
        "product_display_name", "sub_category")
    return raw.unionByName(clean)


def _known(lines: DataFrame, raw_customers: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Lines flagged with whether their customer and product exist in the exports."""
    customers = raw_customers.select(F.col("customer_id").alias("_cid")).where(
        F.col("_cid").isNotNull()).distinct().withColumn("_customer_known", F.lit(True))
    products = raw_products.select(F.col("id").alias("_pid")).where(
        F.col("_pid").isNotNull()).distinct().withColumn("_product_known", F.lit(True))
    flagged = (lines.join(customers, lines["customer_id"] == customers["_cid"], "left")
               .join(products, lines["product_id"] == products["_pid"], "left"))
    return flagged.withColumns({
        "unknown_customer": F.col("_customer_known").isNull(),
        "unknown_product": F.col("_product_known").isNull(),
    }).drop("_cid", "_pid", "_customer_known", "_product_known")


def orphan_order_lines(lines: DataFrame, raw_customers: DataFrame,
                       raw_products: DataFrame) -> DataFrame:
    """Lines naming a customer or product missing from the exports."""
    flagged = _known(lines, raw_customers, raw_products)
    return flagged.where(F.col("unknown_customer") | F.col("unknown_product")).select(
        "booking_id", "created_at", "customer_id", "product_id", "payment_status",
        "unknown_customer", "unknown_product")


# Checks a line must pass, in report order, with the condition under which it fails.
def _line_failures() -> list[tuple[str, F.Column]]:
    required = ["customer_id", "product_id", "quantity", "item_price", "payment_status",
                "total_amount", "created_at"]
    checks = [(f"missing_{c}", F.col(c).isNull()) for c in required]
    checks += [("negative_quantity", F.col("quantity") < 0),
               ("negative_price", F.col("item_price") < 0),
               ("unknown_product", F.col("unknown_product")),
               ("unknown_customer", F.col("unknown_customer"))]
    return checks


def checked_lines(lines: DataFrame, raw_customers: DataFrame,
                  raw_products: DataFrame) -> DataFrame:
    """Every line with ``failed_checks``, the names of the checks it fails (empty if none), and
    ``outcome``, ``valid`` or ``failed``, to store the lines by."""
    flagged = _known(lines, raw_customers, raw_products)
    names = F.filter(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name))
                               for name, cond in _line_failures()]), lambda x: x.isNotNull())
    return flagged.withColumn("failed_checks", names).select(
        *LINE_COLUMNS, "failed_checks",
        F.when(F.size("failed_checks") == 0, VALID).otherwise(FAILED).alias("outcome"))


def valid_lines(checked: DataFrame) -> DataFrame:
    """Lines passing every check, with the order-line columns."""
    return checked.where(F.col("outcome") == VALID).select(*LINE_COLUMNS)


def quarantined_lines(checked: DataFrame) -> DataFrame:
    """Lines failing at least one check, with the failed check names."""
    return checked.where(F.col("outcome") == FAILED).drop("outcome")


def quality_summary(raw_customers: DataFrame, raw_products: DataFrame, raw_orders: DataFrame,
                    products: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per check with the number of failing rows.

    Checks over the same table share one aggregate (one scan of the order lines answers four
    checks, one scan of the catalogue two); the parts are unioned into a single report.
    """
    def one(name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("failing_rows")).select(
            F.lit(name).alias("check_name"), "failing_rows")

    def several(df: DataFrame, checks_by_name: dict[str, F.Column]) -> DataFrame:
        counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(name)
                          for name, cond in checks_by_name.items()])
        return counts.unpivot([], list(checks_by_name), "check_name", "failing_rows")

    ids = F.count_distinct("customer_id") + F.coalesce(
        F.max(F.col("customer_id").isNull().cast("int")), F.lit(0))
    duplicate_rows = raw_customers.agg((F.count(F.lit(1)) - ids).alias("failing_rows")).select(
        F.lit("duplicate_customer_rows").alias("check_name"), "failing_rows")
    parts = [
        duplicate_rows,
        one("email_not_lower", email_case_check(raw_customers)),
        one("shared_emails", duplicate_emails(raw_customers).where(F.col("email").isNotNull())),
        one("duplicate_product_ids", duplicate_product_ids(products)),
        several(products, {"missing_product_name": F.col("product_display_name").isNull()}),
        one("orders_without_lines", orders_without_lines(raw_orders)),
        several(_known(lines, raw_customers, raw_products), {
            "negative_quantity": F.col("quantity") < 0,
            "negative_price": F.col("item_price") < 0,
            "unknown_product_lines": F.col("unknown_product"),
            "unknown_customer_lines": F.col("unknown_customer"),
        }),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part.select("check_name",
                                                F.col("failing_rows").cast("bigint")))
    return result


# Reference SQL (DuckDB) over the raw export tables, used to test the checks above. ------------

def _null_counts_sql(table: str, source: str, columns: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
        f"count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM ({source}) AS t"
        for c in columns)


NULL_PROFILE_SQL = "\nUNION ALL\n".join([
    _null_counts_sql("shop_customers", "SELECT * FROM shop_customers", CUSTOMER_COLUMNS),
    _null_counts_sql("shop_products", "SELECT * FROM shop_products", PRODUCT_COLUMNS),
    _null_counts_sql("shop_orders", "SELECT * FROM shop_orders", ORDER_COLUMNS),
])

REQUIRED_FIELD_NULLS_SQL = "\nUNION ALL\n".join([
    _null_counts_sql("products", CLEAN_PRODUCTS_SQL, ["product_display_name"]),
    _null_counts_sql("order_lines", ORDER_LINES_SQL, REQUIRED_LINE_FIELDS),
])

DUPLICATE_EMAILS_SQL = """
SELECT email, count(DISTINCT customer_id) AS count
FROM shop_customers GROUP BY 1 HAVING count(DISTINCT customer_id) > 1
"""

DUPLICATE_PRODUCT_IDS_SQL = f"""
SELECT product_id, count(*) AS count FROM ({CLEAN_PRODUCTS_SQL}) AS p
GROUP BY 1 HAVING count(*) > 1
"""

EMAIL_CASE_CHECK_SQL = """
SELECT DISTINCT customer_id, email FROM shop_customers WHERE email <> lower(email)
"""

NEGATIVE_VALUES_SQL = f"""
SELECT booking_id, created_at, customer_id, product_id, quantity, item_price
FROM ({ORDER_LINES_SQL}) AS l WHERE quantity < 0 OR item_price < 0
"""

LABEL_DOMAINS_SQL = "\nUNION ALL\n".join(
    [f"SELECT DISTINCT 'customers' AS table_name, '{c}' AS column_name, "
     f"CAST({c} AS VARCHAR) AS value FROM shop_customers" for c in CUSTOMER_LABELS]
    + [f"SELECT DISTINCT 'products', '{c}', CAST({c} AS VARCHAR) FROM ({CLEAN_PRODUCTS_SQL}) AS p"
       for c in PRODUCT_LABELS]
    + [f"SELECT DISTINCT 'order_lines', '{c}', CAST({c} AS VARCHAR) FROM ({ORDER_LINES_SQL}) AS l"
       for c in LINE_LABELS])

LABEL_DRILLDOWN_SQL = f"""
SELECT 'raw' AS stage, id AS product_id, productDisplayName AS product_display_name,
       subCategory AS sub_category
FROM shop_products WHERE subCategory IN ('Skin', 'Skin Care', 'Perfumes', 'Fragrance')
UNION ALL
SELECT 'clean', CAST(product_id AS BIGINT), product_display_name, sub_category
FROM ({CLEAN_PRODUCTS_SQL}) AS p WHERE sub_category IN ('Skin Care', 'Fragrances')
"""

_BASKET_SHAPE = """
SELECT *, CASE
    WHEN product_metadata IS NULL THEN 'missing'
    WHEN NOT json_valid(js) THEN 'invalid'
    WHEN json_type(js) = 'OBJECT' THEN NULL
    WHEN json_type(js) <> 'ARRAY' THEN 'invalid'
    WHEN NOT list_bool_and(list_transform(from_json(js, '["JSON"]'),
                                          lambda x: json_type(x) IN ('OBJECT', 'NULL')))
         THEN 'invalid'
    WHEN json_array_length(js) = 0 THEN 'empty'
  END AS reason
FROM (SELECT *, replace(product_metadata, '''', '"') AS js FROM shop_orders) AS q
"""

ORDERS_WITHOUT_LINES_SQL = f"""
SELECT booking_id, created_at, customer_id, product_metadata, payment_status, total_amount,
       reason
FROM ({_BASKET_SHAPE}) AS b WHERE reason IS NOT NULL
"""

_FLAGGED_LINES = f"""
SELECT l.*,
       l.customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
         OR l.customer_id IS NULL AS unknown_customer,
       l.product_id IS NULL
         OR l.product_id NOT IN (SELECT id FROM shop_products WHERE id IS NOT NULL)
         AS unknown_product
FROM ({ORDER_LINES_SQL}) AS l
"""

ORPHAN_ORDER_LINES_SQL = f"""
SELECT booking_id, created_at, customer_id, product_id, payment_status, unknown_customer,
       unknown_product
FROM ({_FLAGGED_LINES}) AS f WHERE unknown_customer OR unknown_product
"""

QUALITY_SUMMARY_SQL = f"""
SELECT 'duplicate_customer_rows' AS check_name,
       (SELECT count(*) - count(DISTINCT customer_id) FROM shop_customers) AS failing_rows
UNION ALL SELECT 'email_not_lower', (SELECT count(*) FROM ({EMAIL_CASE_CHECK_SQL}) AS q)
UNION ALL SELECT 'shared_emails',
       (SELECT count(*) FROM ({DUPLICATE_EMAILS_SQL}) AS q WHERE email IS NOT NULL)
UNION ALL SELECT 'duplicate_product_ids', (SELECT count(*) FROM ({DUPLICATE_PRODUCT_IDS_SQL}) AS q)
UNION ALL SELECT 'missing_product_name',
       (SELECT count(*) FROM ({CLEAN_PRODUCTS_SQL}) AS q WHERE product_display_name IS NULL)
UNION ALL SELECT 'orders_without_lines', (SELECT count(*) FROM ({ORDERS_WITHOUT_LINES_SQL}) AS q)
UNION ALL SELECT 'negative_quantity',
       (SELECT count(*) FROM ({ORDER_LINES_SQL}) AS q WHERE quantity < 0)
UNION ALL SELECT 'negative_price',
       (SELECT count(*) FROM ({ORDER_LINES_SQL}) AS q WHERE item_price < 0)
UNION ALL SELECT 'unknown_product_lines',
       (SELECT count(*) FROM ({_FLAGGED_LINES}) AS q WHERE unknown_product)
UNION ALL SELECT 'unknown_customer_lines',
       (SELECT count(*) FROM ({_FLAGGED_LINES}) AS q WHERE unknown_customer)
"""
