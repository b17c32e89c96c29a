"""Copies of the exports for outside analysts: identities hidden, tables still linked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.sources.exports import ShopExports
from emporium.sources.tables import save_layer


def pseudonym(column: str, secret: str) -> Column:
    """A value's SHA-256 digest together with a secret: equal values stay equal, and without the
    secret nobody can find a value by trying all of them. NULL stays NULL."""
    return F.sha2(F.concat(F.lit(f"{secret}:"), F.col(column).cast("string")), 256)


def pseudonymised_customers(raw_customers: DataFrame, secret: str) -> DataFrame:
    """Every customer record with a key in place of its id, and nothing that names a person."""
    return raw_customers.select(
        pseudonym("customer_id", secret).alias("customer_key"), "gender", "device_type",
        "home_location", "home_country", "first_join_date")


def pseudonymised_orders(raw_orders: DataFrame, secret: str) -> DataFrame:
    """Every order row with keys in place of its three ids, and without the place of delivery."""
    return raw_orders.select(
        "created_at", pseudonym("customer_id", secret).alias("customer_key"),
        pseudonym("booking_id", secret).alias("booking_key"),
        pseudonym("session_id", secret).alias("session_key"), "product_metadata",
        "payment_method", "payment_status", "promo_amount", "promo_code", "shipment_fee",
        "shipment_date_limit", "total_amount")


def share_exports(exports: ShopExports, folder: str, secret: str) -> DataFrame:
    """Write both copies under ``folder`` and return that of the orders.

    The secret never reaches the written files, but Spark's event log shows query plans with it
    unless ``spark.sql.redaction.string.regex`` matches it.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret; without one, ids can be found by trying them all")
    save_layer(pseudonymised_customers(exports.customers, secret), f"{folder}/customers",
               merge=False)
    return save_layer(pseudonymised_orders(exports.orders, secret), f"{folder}/orders", merge=False)
