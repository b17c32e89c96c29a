"""The eight layer tables, rebuilt as a whole or brought up to date batch by batch.

Every update writes new part folders and then puts all tables in place at once (see
:mod:`emporium.sources.versions`). Beside the layer tables lie the sums per customer and per product
over all order lines so far. A batch only adds its own lines to them, and the marts are built from the
sums, so no update reads the orders of earlier batches again.
"""

from __future__ import annotations

import datetime as dt
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.plans import marts, silver
from emporium.sources.exports import ShopExports
from emporium.sources.tables import merge_schema
from emporium.sources.versions import VersionedTables

LAYER_TABLES = [
    "bronze_customer", "bronze_product", "bronze_transactions",
    "silver_customer", "silver_product", "silver_transactions",
    "gold_customer_rank", "gold_product_sales",
]
# A table of more parts than this is rewritten as one.
MOST_PARTS = 60
PUBLISHED = {"silver_customer", "silver_product", "silver_transactions", "gold_customer_rank",
             "gold_product_sales"}


def table_path(out_root: str, table: str) -> str:
    """``<root>/<layer>/<entity>`` for a table named ``<layer>_<entity>``."""
    layer, entity = table.split("_", 1)
    return f"{out_root.rstrip('/')}/{layer}/{entity}"


def full_refresh(exports: ShopExports, out_root: str, database: str,
                 as_of: dt.date | str | None = None, fmt: str = "parquet") -> DataFrame:
    """Rebuild every layer table and return ``(table_name, row_count)`` per table.

    Columns that only the earlier tables have stay, as NULL. All tables change together when the last
    one is complete, so a run that stops midway changes nothing and a rerun completes.
    """
    tables = VersionedTables(exports.spark, out_root, fmt)
    state = tables.state()
    new = {"number": state["number"], "parts": {}, "before": state["number"], "batches": []}
    add_rows(tables, new, exports, earlier=state["parts"])
    build_marts(tables, new, as_of)
    tables.commit(new)
    return publish_all(tables, database)


def apply_batch(exports: ShopExports, out_root: str, database: str, batch: str,
                as_of: dt.date | str | None = None, fmt: str = "parquet") -> DataFrame:
    """Add a batch of exports to the layer tables and return ``(table_name, row_count)`` per table.

    ``batch`` names it; a batch applied before changes nothing, and one that stopped midway is
    completed by running it again. A customer id that several batches hold keeps its first record.
    Sales of products and customers that only a later batch lists count from then on.
    """
    tables = VersionedTables(exports.spark, out_root, fmt)
    state = tables.state()
    applied = state.get("batches", [])
    if batch not in applied:
        new = state | {"parts": {name: [*parts] for name, parts in state["parts"].items()},
                       "before": state["number"], "batches": [*applied, batch]}
        add_rows(tables, new, exports)
        build_marts(tables, new, as_of)
        tables.commit(new)
    return publish_all(tables, database)


def add_rows(tables: VersionedTables, state: dict[str, Any], exports: ShopExports,
             earlier: dict[str, list[str]] | None = None) -> None:
    """Add the exports' rows to the bronze and silver tables and to the sums that ``state`` lists."""
    parts = state["parts"]

    def add(rows: DataFrame, table: str) -> DataFrame:
        if earlier and table in earlier:
            rows = merge_schema(rows, tables.read_parts(earlier[table]).schema)
        new = tables.write(rows, table)
        held = parts.setdefault(table, [])
        held.append(new)
        if len(held) > MOST_PARTS:
            parts[table] = [tables.write(tables.read_parts(held), table)]
        return tables.read_parts([new])

    def add_sums(sums: DataFrame, table: str, added) -> None:
        if table in parts:
            sums = sums.unionByName(tables.read_parts(parts[table]))
        parts[table] = [tables.write(added(sums), table)]

    customers = silver.clean_customers(add(exports.customers, "bronze_customer"))
    if "silver_customer" in parts:
        known = tables.read_parts(parts["silver_customer"]).select(
            F.col("customer_id").alias("_known"))
        customers = customers.join(known, F.col("customer_id").eqNullSafe(F.col("_known")),
                                   "left_anti")
    add(customers, "silver_customer")
    add(silver.clean_products(add(exports.products, "bronze_product")), "silver_product")

    last_key = state.get("last_key", 0)
    lines = silver.order_lines(add(exports.orders, "bronze_transactions")).withColumn(
        "transaction_id", F.col("transaction_id") + last_key)
    lines = add(lines, "silver_transactions")
    state["last_key"] = lines.agg(F.max("transaction_id")).first()[0] or last_key
    add_sums(marts.customer_line_sums(lines), "customer_sums", marts.added_customer_sums)
    add_sums(marts.product_line_sums(lines), "product_sums", marts.added_product_sums)


def build_marts(tables: VersionedTables, state: dict[str, Any],
                as_of: dt.date | str | None) -> None:
    """Write both gold tables anew from the customers, products and sums that ``state`` lists."""
    parts = state["parts"]
    ranking = marts.customer_rank_from(
        tables.read_parts(parts["silver_customer"]),
        marts.measures_from_sums(tables.read_parts(parts["customer_sums"])), as_of)
    sales = marts.product_sales_from(tables.read_parts(parts["silver_product"]),
                                     tables.read_parts(parts["product_sums"]))
    parts["gold_customer_rank"] = [tables.write(ranking, "gold_customer_rank")]
    parts["gold_product_sales"] = [tables.write(sales, "gold_product_sales")]


def publish_all(tables: VersionedTables, database: str) -> DataFrame:
    """Publish the silver and gold tables by name and count the rows of all eight."""
    for table in sorted(PUBLISHED):
        tables.publish(table, f"{database}.{table}")
    return row_counts(tables, tables.state()["parts"])


def row_counts(tables: VersionedTables, parts: dict[str, list[str]]) -> DataFrame:
    """``(table_name, row_count)`` for each layer table; one without parts has no rows."""
    found = None
    for name in LAYER_TABLES:
        rows = tables.read_parts(parts[name]) if name in parts else tables.spark.range(0)
        count = rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        found = found.unionByName(count) if found else count
    return found


def _reference_sql() -> str:
    counts = {
        "bronze_customer": "SELECT count(*) FROM shop_customers",
        "bronze_product": "SELECT count(*) FROM shop_products",
        "bronze_transactions": "SELECT count(*) FROM shop_orders",
        "silver_customer": "SELECT count(DISTINCT TRY_CAST(customer_id AS INTEGER)) "
                           "FROM shop_customers",
        "silver_product": "SELECT count(*) FROM shop_products",
        "silver_transactions": f"SELECT count(*) FROM ({silver.ORDER_LINES_SQL}) AS l",
        "gold_customer_rank": "SELECT count(DISTINCT TRY_CAST(customer_id AS INTEGER)) "
                              "FROM shop_customers",
        "gold_product_sales": f"SELECT count(*) FROM ({marts.PRODUCT_SALES_SQL}) AS s",
    }
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS table_name, ({query}) AS row_count"
                                for name, query in counts.items())


# Reference SQL (DuckDB): the row count of every layer table.
FULL_REFRESH_SQL = _reference_sql()
