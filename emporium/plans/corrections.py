"""Taking back what the layer tables hold: a bad batch, a customer's data, a wrong month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.timeparts import parse_instant
from emporium.plans import marts, silver
from emporium.plans.refresh import build_marts, publish_all, row_counts
from emporium.sources.versions import STATES, VersionedTables, folder_names

# Where each table names the customer of a row.
CUSTOMER_TABLES = ["bronze_customer", "bronze_transactions", "silver_customer",
                   "silver_transactions", "customer_sums"]
LINES = "order_lines"
MONTH = "month"


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    return before.withColumnRenamed("row_count", "rows_before").join(
        after.withColumnRenamed("row_count", "rows_after"), "table_name")


def roll_back(tables: VersionedTables, database: str, batch: str) -> DataFrame:
    """Undo ``batch`` if it is the latest applied, and return each table's rows before and after.

    All tables go back to the files they had; the batch counts as not applied and may come again.
    If another batch is the latest, or this one is undone already, nothing changes. The state before an
    erasure can't come back.
    """
    state = tables.state()
    before = row_counts(tables, state["parts"])
    if state.get("batches", [])[-1:] == [batch]:
        if state.get("before") is None:
            raise ValueError(f"the tables before {batch} no longer exist")
        # Keys stay unique even if the undone lines were read meanwhile.
        tables.commit(tables.state(state["before"]) | {
            "number": state["number"], "last_key": state["last_key"]})
    return _changes(before, publish_all(tables, database))


def erase_customers(tables: VersionedTables, database: str, ids: DataFrame,
                    as_of: dt.date | str | None = None) -> DataFrame:
    """Remove all rows of the customers in the one column of ``ids``, and return each table's rows before
    and after.

    The marts are built anew, so sales disappear and ranks close up. Afterwards every file that no
    longer belongs to a table, left by earlier updates or by one that stopped, is overwritten with an
    empty one. Running it again after a stop completes the erasure.
    """
    state = tables.state()
    before = row_counts(tables, state["parts"])
    if not state["parts"]:
        return _changes(before, before)
    erased = ids.toDF("_erased").select(F.col("_erased").cast("long")).distinct()
    parts = dict(state["parts"])
    for name in CUSTOMER_TABLES:
        rows = tables.read_parts(parts[name])
        parts[name] = [tables.write(rows.join(
            erased, F.col("customer_id").cast("long") == F.col("_erased"), "left_anti"), name)]
    parts["product_sums"] = [tables.write(marts.product_line_sums(
        tables.read_parts(parts["silver_transactions"])), "product_sums")]
    new = state | {"parts": parts, "before": None}
    build_marts(tables, new, as_of)
    # Counted before the old files go.
    counted = tables.spark.createDataFrame(before.collect(), before.schema)
    tables.commit(new)
    after = publish_all(tables, database)
    empty_unused_parts(tables)
    return _changes(counted, after)


def empty_unused_parts(tables: VersionedTables) -> None:
    """Overwrite every part that the current tables don't use with an empty one."""
    used = {part for parts in tables.state()["parts"].values() for part in parts}
    nothing = tables.spark.range(0)
    for table in folder_names(tables.spark, tables.root):
        if table != STATES:
            for name in folder_names(tables.spark, f"{tables.root}/{table}"):
                if f"{table}/{name}" not in used:
                    tables.write(nothing, table, name)


def store_lines_by_month(tables: VersionedTables, orders: DataFrame) -> None:
    """Write the order lines of an export, a folder for each UTC month of ``created_at``."""
    state = tables.state()
    lines = silver.order_lines(orders)
    folder = tables.write(lines.withColumn(MONTH, F.date_format("created_at", "yyyy-MM")), LINES,
                          partition_by=[MONTH])
    months = [name for name in folder_names(tables.spark, f"{tables.root}/{folder}")
              if name.startswith(f"{MONTH}=")]
    parts = sorted(f"{folder}/{name}" for name in months)
    if not parts:
        parts = [tables.write(lines.limit(0), LINES)]
    last_key = tables.read_parts(parts).agg(F.max("transaction_id")).first()[0] or 0
    tables.commit(state | {"parts": state["parts"] | {LINES: parts}, "last_key": last_key})


def replace_month(tables: VersionedTables, month: str, corrected: DataFrame, name: str) -> DataFrame:
    """Put the lines of a corrected order export in place of those of ``month`` (``2021-12``).

    Orders of other months in the export are ignored. Only the month's own files are written; readers
    by path and by ``name`` see the old or the new month. Returns the whole table.
    """
    state = tables.state()
    rows = corrected.where(F.date_format(parse_instant("created_at"), "yyyy-MM") == month)
    lines = silver.order_lines(rows).withColumn(
        "transaction_id", F.col("transaction_id") + state["last_key"])
    new = tables.write(lines, LINES, f"replaced-{state['number']}/{MONTH}={month}")
    others = [part for part in state["parts"][LINES] if not part.endswith(f"/{MONTH}={month}")]
    last_key = tables.read_parts([new]).agg(F.max("transaction_id")).first()[0]
    tables.commit(state | {"parts": state["parts"] | {LINES: [*others, new]},
                           "last_key": last_key or state["last_key"]})
    tables.publish(LINES, name)
    return tables.read(LINES)
