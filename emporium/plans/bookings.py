"""An orders table holding the current row of every booking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.timeparts import parse_instant
from emporium.operators.merge import upsert_latest
from emporium.sources.exports import ORDER_COLUMNS
from emporium.sources.tables import existing_schema, read_table, write_table

# The key columns first, the others as exported.
BOOKING_COLUMNS = sorted(ORDER_COLUMNS, key=lambda name: name != "booking_id")


def booking_rows(raw_orders: DataFrame) -> DataFrame:
    """Order export rows shaped for the bookings table (created_at as a timestamp)."""
    return raw_orders.withColumn("created_at", parse_instant("created_at")).select(
        *BOOKING_COLUMNS)


def merge_bookings(batch: DataFrame, target_path: str, fmt: str = "parquet") -> DataFrame:
    """Merge a batch of raw order rows into the bookings table at ``target_path``.

    The merged rows take the place of the table once they are complete. A merge that stops midway
    leaves it as it was, and running it again completes it. Returns the table as stored.
    """
    spark = batch.sparkSession
    current = read_table(spark, target_path, fmt) if existing_schema(
        spark, target_path, fmt) else None
    merged = upsert_latest(current, booking_rows(batch), ["booking_id"], F.col("created_at"))
    write_table(merged, target_path, fmt=fmt, merge=False)
    return read_table(spark, target_path, fmt)
