"""Every version of each customer record, with the dates it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.timeparts import parse_instant, utc_date
from emporium.operators.dedup import keep_latest_per_key
from emporium.plans.orders import distinct_orders
from emporium.sources.tables import existing_schema, read_table, write_table


def apply_customer_export(export: DataFrame, path: str, date: dt.date | str) -> DataFrame:
    """Take a full customer export of ``date`` into the history at ``path`` and return the history.

    A record that differs from its customer's current version in any column closes that version
    and opens another; equal records change nothing, so the latest export may be applied again.
    Customers missing from the export keep their version. Exports come in date order. Of several
    records of one customer in an export the same one is taken on every run.
    """
    spark, columns = export.sparkSession, export.columns
    day = F.lit(str(date)).cast("date")
    one = keep_latest_per_key(export, ["customer_id"], F.xxhash64(*columns))
    opened = one.withColumns({"valid_from": day, "valid_to": F.lit(None).cast("date")})
    if existing_schema(spark, path):
        history = read_table(spark, path)
        current = history.where("valid_to is null").select(F.struct("*").alias("old"))
        pairs = current.join(opened.select(F.struct("*").alias("new")), F.expr(
            "old.customer_id <=> new.customer_id"), "full")
        same = F.struct(*(F.col(f"old.{name}") for name in columns)).eqNullSafe(
            F.struct(*(F.col(f"new.{name}") for name in columns)))
        versions = F.when(F.col("old").isNull(), F.array("new")).when(
            F.col("new").isNull() | same, F.array("old")).otherwise(
            F.array(F.col("old").withField("valid_to", day), F.col("new")))
        opened = history.where("valid_to is not null").unionByName(pairs.select(F.inline(versions)))
    write_table(opened, path, merge=False)
    return read_table(spark, path)


def orders_with_customer_version(raw_orders: DataFrame, history: DataFrame) -> DataFrame:
    """Each distinct order with its customer's record of that time, so that a later move or new
    device doesn't rewrite past sales.

    ``history`` holds versions that never overlap, as :func:`apply_customer_export` keeps them; each
    begins at midnight UTC. Orders that no version covers stay, with NULLs. The join is on the
    customer, so adaptive execution can split a very active one over many tasks.
    """
    orders = distinct_orders(raw_orders).select(
        "booking_id", parse_instant("created_at").alias("created_at"), "customer_id")
    versions = history.select(F.col("customer_id").alias("_customer"), "valid_from", "valid_to",
                              "email", "device_id", "device_type", "home_location")
    day = utc_date("created_at")
    valid = (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    return orders.join(versions, (F.col("customer_id") == F.col("_customer")) & valid, "left").drop(
        "_customer", "valid_to")
