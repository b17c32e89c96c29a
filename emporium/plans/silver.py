"""Silver layer: typed, cleaned customers, products and order lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.baskets import basket_problem, parse_basket
from emporium.functions.casting import cast_columns
from emporium.functions.labels import compose_recodes, recode, recode_groups, sentinel_to_null
from emporium.operators.dedup import keep_latest_per_key
from emporium.operators.indexing import with_consecutive_index

# Silver types of the customer export; unlisted columns stay text.
CUSTOMER_TYPES = {
    "customer_id": "int",
    "birthdate": "date",
    "home_location_lat": "double",
    "home_location_long": "double",
    "first_join_date": "date",
}

# Silver types and snake-case names of the product catalogue.
PRODUCT_TYPES = {"id": "int", "year": "int"}
PRODUCT_RENAMES = {
    "id": "product_id",
    "masterCategory": "master_category",
    "subCategory": "sub_category",
    "articleType": "article_type",
    "baseColour": "base_colour",
    "productDisplayName": "product_display_name",
}

# Product gender labels grouped into codes; any other value, NULL included, is "Undefined".
GENDER_CODES = {"M": ["Men", "Boys"], "F": ["Women", "Girls"], "U": ["Unisex"]}
GENDER_DEFAULT = "Undefined"

# Sub-category fixes, applied as three ordered passes (each sees the previous one's output).
SUB_CATEGORY_PASSES = [
    {"Skin": "Skin Care"},
    {"Perfumes": "Fragrance"},
    {"Apparel Set": "Apparel Sets", "Dress": "Dresses", "Saree": "Sarees",
     "Water Bottle": "Water Bottles", "Sandal": "Sandals", "Fragrance": "Fragrances"},
]
SUB_CATEGORY_FIXES = compose_recodes(SUB_CATEGORY_PASSES)

# Article-type spelling fixes.
ARTICLE_TYPE_FIXES = {
    "Tshirts": "T-Shirts",
    "Night suits": "Night Suits",
    "Key chain": "Key Chain",
    "Ipad": "iPad",
    "Mens Grooming Kit": "Men's Grooming Kit",
}

# Columns whose exact text "NA" means missing.
NA_COLUMNS = ["base_colour", "usage"]

# Order-line columns, their silver types and order.
LINE_TYPES = {
    "transaction_id": "bigint",
    "customer_id": "int",
    "booking_id": "string",
    "session_id": "string",
    "product_id": "int",
    "quantity": "int",
    "item_price": "double",
    "payment_method": "string",
    "payment_status": "string",
    "promo_amount": "double",
    "promo_code": "string",
    "shipment_fee": "double",
    "shipment_date_limit": "timestamp",
    "shipment_location_lat": "double",
    "shipment_location_long": "double",
    "total_amount": "double",
    "created_at": "timestamp",
}
LINE_COLUMNS = list(LINE_TYPES)
ITEM_LINE_COLUMNS = [c for c in LINE_COLUMNS if c != "transaction_id"]
ITEM_FIELDS = ["product_id", "quantity", "item_price"]


def clean_customers(raw: DataFrame, strict: bool = False,
                    prefer: Column | None = None) -> DataFrame:
    """Typed customers, one whole row per ``customer_id``, with ``name`` appended.

    Casting happens before deduplication, so ids equal after the cast collapse (all NULL ids
    form one row). The surviving row of an id is the one with the greatest ``prefer`` value
    (an expression over the typed columns); by default a hash of the whole row, so the same
    row survives on every run however the export is split. ``name`` is first name, a space
    and last name exactly as given, NULL if either part is NULL. Emails and other text pass
    unchanged.
    """
    typed = cast_columns(raw, CUSTOMER_TYPES, strict)
    order = F.xxhash64(*[F.col(c) for c in typed.columns]) if prefer is None else prefer
    one = keep_latest_per_key(typed, ["customer_id"], order)
    named = one.withColumn("name", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")))
    return named.drop("first_name", "last_name")


def clean_products(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed, renamed catalogue with normalised labels; every input row is kept."""
    typed = cast_columns(raw, PRODUCT_TYPES, strict).withColumnsRenamed(PRODUCT_RENAMES)
    return typed.withColumns({
        "gender": recode_groups("gender", GENDER_CODES, GENDER_DEFAULT),
        "sub_category": recode("sub_category", SUB_CATEGORY_FIXES),
        "article_type": recode("article_type", ARTICLE_TYPE_FIXES),
        **{c: sentinel_to_null(c, "NA") for c in NA_COLUMNS},
    })


def keyed_orders(raw_orders: DataFrame, order: list[Column] | None = None) -> DataFrame:
    """Order rows with ``transaction_id`` (positive, one per order row) and parsed basket.

    By default the key comes from ``monotonically_increasing_id``: unique and positive but
    not consecutive, and tied to the input's partitioning, so write the result once and read
    it back instead of recomputing it. With ``order`` the keys are 1..n in that order and do
    not depend on how the input is split (at the cost of a range shuffle).
    """
    if order is None:
        keyed = raw_orders.withColumn("transaction_id", F.monotonically_increasing_id() + F.lit(1))
    else:
        keyed = with_consecutive_index(raw_orders, order, name="transaction_id")
    return keyed.withColumn("_basket", parse_basket("product_metadata"))


def expand_baskets(orders: DataFrame, strict: bool = False,
                   columns: list[str] = LINE_COLUMNS) -> DataFrame:
    """One typed row per basket element of each order row (``_basket`` parsed).

    ``explode`` gives no row for a NULL or empty basket; a NULL element gives a row whose
    item fields are NULL.
    """
    exploded = orders.withColumn("_item", F.explode("_basket"))
    flat = exploded.select(
        *[F.col(f"_item.{c}").alias(c) if c in ITEM_FIELDS else F.col(c) for c in columns])
    return cast_columns(flat, {c: LINE_TYPES[c] for c in columns}, strict)


def order_lines(raw_orders: DataFrame, strict: bool = False,
                order: list[Column] | None = None) -> DataFrame:
    """Key each order row, parse its basket and expand it into typed order lines."""
    return expand_baskets(keyed_orders(raw_orders, order), strict)


def line_items(raw_orders: DataFrame, strict: bool = False) -> DataFrame:
    """Order lines without the surrogate key, for reports that do not need it.

    Without the non-deterministic key, filters on order columns (such as the payment status)
    move below the basket parsing and into the scan.
    """
    parsed = raw_orders.withColumn("_basket", parse_basket("product_metadata"))
    return expand_baskets(parsed, strict, ITEM_LINE_COLUMNS)


def orders_without_lines(raw_orders: DataFrame) -> DataFrame:
    """Order rows whose basket yields no line, with the reason: missing, empty or invalid."""
    reasoned = raw_orders.withColumn(
        "reason", basket_problem(F.col("product_metadata"), parse_basket("product_metadata")))
    return reasoned.where(F.col("reason").isNotNull()).select(
        "booking_id", "created_at", "customer_id", "product_metadata", "payment_status",
        "total_amount", "reason")


# Reference SQL (DuckDB) over the raw export tables, used to test the builds above. -------------

# The cleaned catalogue: same recodes, exact and case-sensitive.
CLEAN_PRODUCTS_SQL = """
SELECT TRY_CAST(id AS INTEGER) AS product_id,
       CASE WHEN gender IN ('Men', 'Boys') THEN 'M'
            WHEN gender IN ('Women', 'Girls') THEN 'F'
            WHEN gender = 'Unisex' THEN 'U'
            ELSE 'Undefined' END AS gender,
       masterCategory AS master_category,
       CASE subCategory
            WHEN 'Skin' THEN 'Skin Care'
            WHEN 'Perfumes' THEN 'Fragrances'
            WHEN 'Fragrance' THEN 'Fragrances'
            WHEN 'Apparel Set' THEN 'Apparel Sets'
            WHEN 'Dress' THEN 'Dresses'
            WHEN 'Saree' THEN 'Sarees'
            WHEN 'Water Bottle' THEN 'Water Bottles'
            WHEN 'Sandal' THEN 'Sandals'
            ELSE subCategory END AS sub_category,
       CASE articleType
            WHEN 'Tshirts' THEN 'T-Shirts'
            WHEN 'Night suits' THEN 'Night Suits'
            WHEN 'Key chain' THEN 'Key Chain'
            WHEN 'Ipad' THEN 'iPad'
            WHEN 'Mens Grooming Kit' THEN 'Men''s Grooming Kit'
            ELSE articleType END AS article_type,
       nullif(baseColour, 'NA') AS base_colour,
       season,
       TRY_CAST(year AS INTEGER) AS year,
       nullif(usage, 'NA') AS usage,
       productDisplayName AS product_display_name
FROM shop_products
"""

# Order lines of a source of order rows ({source}); baskets are rewritten to standard JSON,
# a bare object becomes a one-element list, and a field that is not a JSON integer is NULL.
_LINES_TEMPLATE = """
SELECT customer_id_raw AS customer_id_long,
       TRY_CAST(customer_id_raw AS INTEGER) AS customer_id, booking_id, session_id,
       CASE WHEN json_type(e, '$.product_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(e, '$.product_id') AS INTEGER) END AS product_id,
       CASE WHEN json_type(e, '$.quantity') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(e, '$.quantity') AS INTEGER) END AS quantity,
       CASE WHEN json_type(e, '$.item_price') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(json_extract_string(e, '$.item_price') AS DOUBLE) END AS item_price,
       payment_method, payment_status,
       TRY_CAST(promo_amount AS DOUBLE) AS promo_amount, promo_code,
       TRY_CAST(shipment_fee AS DOUBLE) AS shipment_fee,
       TRY_CAST(replace(shipment_date_limit, 'Z', '') AS TIMESTAMP) AS shipment_date_limit,
       TRY_CAST(shipment_location_lat AS DOUBLE) AS shipment_location_lat,
       TRY_CAST(shipment_location_long AS DOUBLE) AS shipment_location_long,
       TRY_CAST(total_amount AS DOUBLE) AS total_amount,
       TRY_CAST(replace(created_at, 'Z', '') AS TIMESTAMP) AS created_at,
       created_at AS created_at_text
FROM (
  SELECT *, unnest(from_json(arr, '["JSON"]')) AS e
  FROM (
    SELECT * EXCLUDE (customer_id), customer_id AS customer_id_raw,
           CASE WHEN json_valid(js) AND json_type(js) = 'ARRAY' THEN js
                WHEN json_valid(js) AND json_type(js) = 'OBJECT' THEN '[' || js || ']' END AS arr
    FROM (SELECT *, replace(product_metadata, '''', '"') AS js FROM ({source}) AS src) AS quoted
  ) AS wrapped
  WHERE arr IS NOT NULL
    AND list_bool_and(list_transform(from_json(arr, '["JSON"]'),
                                     lambda x: json_type(x) IN ('OBJECT', 'NULL')))
) AS items
"""

# Every order row's lines, and the lines of each distinct (booking_id, created_at).
ORDER_LINES_SQL = _LINES_TEMPLATE.format(source="SELECT * FROM shop_orders")
DISTINCT_ORDER_LINES_SQL = _LINES_TEMPLATE.format(
    source="SELECT DISTINCT ON (booking_id, created_at) * FROM shop_orders")
