"""Bronze layer: the raw exports landed unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emporium.sources.tables import save_layer


def land(export: DataFrame, target_path: str, fmt: str = "parquet") -> DataFrame:
    """Copy an export to its bronze table: every row, column and value as read.

    The table is replaced on each run, so a rerun leaves the same rows; columns of the
    earlier table that the export no longer has stay, as NULL.
    """
    return save_layer(export, target_path, fmt=fmt, merge=True)


# Reference SQL (DuckDB): the bronze tables equal the exports.
LAND_CUSTOMERS_SQL = "SELECT * FROM shop_customers"
LAND_PRODUCTS_SQL = "SELECT * FROM shop_products"
LAND_ORDERS_SQL = "SELECT * FROM shop_orders"
