"""Readers for the raw shop exports.

The exports keep every field as text, as exported, except the integer ids. Reading them with a
declared schema (never inference) keeps the column types stable from run to run and lets
Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def _text_schema(id_column: str, columns: list[str]) -> StructType:
    return StructType([
        StructField(c, LongType() if c == id_column else StringType(), True) for c in columns
    ])


# Customer export: one line per account record.
CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "username", "email", "gender", "birthdate",
    "device_type", "device_id", "device_version", "home_location_lat", "home_location_long",
    "home_location", "home_country", "first_join_date",
]
CUSTOMER_SCHEMA = _text_schema("customer_id", CUSTOMER_COLUMNS)

# Product catalogue: one line per listing, camelCase names as exported.
PRODUCT_COLUMNS = [
    "id", "gender", "masterCategory", "subCategory", "articleType", "baseColour", "season",
    "year", "usage", "productDisplayName",
]
PRODUCT_SCHEMA = _text_schema("id", PRODUCT_COLUMNS)

# Order export: one line per order event; the basket is text in product_metadata.
ORDER_COLUMNS = [
    "created_at", "customer_id", "booking_id", "session_id", "product_metadata",
    "payment_method", "payment_status", "promo_amount", "promo_code", "shipment_fee",
    "shipment_date_limit", "shipment_location_lat", "shipment_location_long", "total_amount",
]
ORDER_SCHEMA = _text_schema("customer_id", ORDER_COLUMNS)

# Page log: one line per product page that a signed-in customer opened.
VIEW_SCHEMA = StructType([
    StructField("viewed_at", StringType()), StructField("customer_id", LongType()),
    StructField("product_id", LongType()), StructField("action", StringType())])

EXPORT_SCHEMAS = {
    "shop_customers": CUSTOMER_SCHEMA,
    "shop_products": PRODUCT_SCHEMA,
    "shop_orders": ORDER_SCHEMA,
    "shop_views": VIEW_SCHEMA,
}


def read_export(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Read one export with its declared columns.

    ``fmt="csv"`` reads comma-separated text by the names in its header row, whatever the column
    order, with Spark's default CSV rules (empty fields become NULL, the text ``NA`` stays text);
    a missing column raises ValueError, and so does Spark for a file whose header differs from that
    of the others. ``options`` pass straight to the reader, for example
    ``{"escape": '"'}`` for doubled quotes.
    """
    options = options or {}
    if fmt != "csv":
        return spark.read.schema(schema).options(**options).format(fmt).load(path).select(
            *schema.fieldNames())
    rows = spark.read.options(header=True, sep=",", inferSchema=False, enforceSchema=False).options(
        **options).csv(path)
    if missing := set(schema.fieldNames()) - set(rows.columns):
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return rows.select(*(F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields))


class ShopExports:
    """The exports found in one folder as ``shop_customers``, ``shop_products``, ``shop_orders`` and
    ``shop_views`` files of the given format; a job reads only those it needs."""

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet",
                 options: dict[str, str] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt
        self.options = options

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    def _read(self, name: str) -> DataFrame:
        return read_export(self.spark, self.path(name), EXPORT_SCHEMAS[name], self.fmt,
                           self.options)

    @property
    def customers(self) -> DataFrame:
        return self._read("shop_customers")

    @property
    def products(self) -> DataFrame:
        return self._read("shop_products")

    @property
    def orders(self) -> DataFrame:
        return self._read("shop_orders")

    @property
    def views(self) -> DataFrame:
        return self._read("shop_views")
