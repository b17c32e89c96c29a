"""Batches, undoing, erasure and corrected months against rebuilding the tables from all rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from emporium.plans import corrections, refresh, silver
from emporium.sources.exports import ShopExports
from emporium.sources.tables import read_table, write_table
from emporium.sources.versions import VersionedTables

AS_OF = "2026-02-26"
KEYS = {"transaction_id"}


class Part(ShopExports):
    """The exports' rows that ``keep`` selects per table."""

    def __init__(self, exports: ShopExports, **keep: str) -> None:
        super().__init__(exports.spark, exports.folder)
        self.keep = keep

    def _read(self, name: str):
        return super()._read(name).where(self.keep[name])


def contents(tables: VersionedTables, table: str) -> Counter:
    """All rows but for the columns that may differ between builds."""
    rows = tables.read(table)
    if table == "silver_customer":
        rows = rows.select("customer_id")
    if table == "gold_customer_rank":
        rows = rows.select("customer_id", "total_orders", "total_spent", F.round("avg_ticket", 6),
                           "first_purchase_date", "last_purchase_date", "customer_rank_by_revenue")
    return Counter(tuple(row) for row in rows.select(
        *(name for name in rows.columns if name not in KEYS)).collect())


def same_tables(one: VersionedTables, other: VersionedTables) -> None:
    for table in refresh.LAYER_TABLES:
        assert contents(one, table) == contents(other, table), table


@pytest.fixture(scope="module")
def halves(spark, odd_dir):
    rules = {"shop_customers": "customer_id % 2 = 0", "shop_products": "id % 2 = 0",
             "shop_orders": "created_at < '2022'"}
    exports = ShopExports(spark, odd_dir)
    return Part(exports, **rules), Part(exports, **{
        name: f"not ({rule})" for name, rule in rules.items()})


def test_batches_give_the_tables_of_a_full_refresh_and_can_be_undone(
        spark, odd_dir, tmp_path, halves, monkeypatch):
    whole = VersionedTables(spark, str(tmp_path / "whole"))
    refresh.full_refresh(ShopExports(spark, odd_dir), whole.root, "whole", AS_OF)
    tables = VersionedTables(spark, str(tmp_path / "batches"))
    refresh.apply_batch(halves[0], tables.root, "parts", "one", AS_OF)
    first = {table: contents(tables, table) for table in refresh.LAYER_TABLES}

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "build_marts", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            refresh.apply_batch(halves[1], tables.root, "parts", "two", AS_OF)
    assert {table: contents(tables, table) for table in first} == first
    for _ in range(2):
        refresh.apply_batch(halves[1], tables.root, "parts", "two", AS_OF)
        same_tables(tables, whole)
    lines = tables.read("silver_transactions")
    orders = lines.groupBy("transaction_id").agg(
        F.countDistinct("booking_id", "created_at").alias("n"))
    assert orders.where("transaction_id <= 0 or n > 1").isEmpty()
    assert spark.table("parts.gold_product_sales").count() == sum(
        contents(whole, "gold_product_sales").values())

    for _ in range(2):
        counts = corrections.roll_back(tables, "parts", "two").collect()
        assert {table: contents(tables, table) for table in first} == first
    assert {row["table_name"]: row["rows_after"] for row in counts} == {
        table: sum(rows.values()) for table, rows in first.items()}
    refresh.apply_batch(halves[1], tables.root, "parts", "two", AS_OF)
    same_tables(tables, whole)


def test_erased_customers_are_in_no_file(spark, odd_dir, tmp_path):
    exports = ShopExports(spark, odd_dir)
    tables = VersionedTables(spark, str(tmp_path / "tables"))
    refresh.full_refresh(exports, tables.root, "erased", AS_OF)
    ids = spark.range(0, 100_000, 50)
    for _ in range(2):
        corrections.erase_customers(tables, "erased", ids, AS_OF)
    others = Part(exports, shop_customers="customer_id % 50 != 0", shop_products="true",
                  shop_orders="customer_id % 50 != 0")
    expected = VersionedTables(spark, str(tmp_path / "expected"))
    refresh.full_refresh(others, expected.root, "expected", AS_OF)
    same_tables(tables, expected)
    for file in (tmp_path / "tables").rglob("*.parquet"):
        rows = spark.read.parquet(str(file))
        if "customer_id" in rows.columns:
            assert rows.where("customer_id % 50 = 0").isEmpty(), file
    assert not spark.table("erased.gold_customer_rank").isEmpty()


def test_a_corrected_month_leaves_the_others_alone(spark, odd_dir, tmp_path, monkeypatch):
    orders = ShopExports(spark, odd_dir).orders
    tables = VersionedTables(spark, str(tmp_path))
    corrections.store_lines_by_month(tables, orders)
    old = tables.state()["parts"]["order_lines"]
    in_month = F.coalesce(F.col("created_at").startswith("2021-12"), F.lit(False))
    corrected = orders.dropDuplicates(["booking_id", "created_at"])
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTables, "commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            corrections.replace_month(tables, "2021-12", corrected, "months.lines")
    assert tables.state()["parts"]["order_lines"] == old
    for _ in range(2):
        found = corrections.replace_month(tables, "2021-12", corrected, "months.lines")
        expected = silver.order_lines(orders.where(~in_month).union(corrected.where(in_month)))
        assert Counter(map(tuple, found.drop("transaction_id").collect())) == Counter(
            map(tuple, expected.drop("transaction_id").collect()))
        assert set(old) - set(tables.state()["parts"]["order_lines"]) == {
            part for part in old if part.endswith("month=2021-12")}
        assert found.groupBy("transaction_id").agg(F.countDistinct("booking_id").alias("n")).where(
            "n > 1").isEmpty()
    assert spark.table("months.lines").count() == found.count()


def test_a_stopped_overwrite_keeps_the_table_and_can_run_again(spark, tmp_path):
    path = str(tmp_path / "table")

    def stop(batches):
        for batch in batches:
            yield batch
        raise RuntimeError("stopped")

    new = spark.range(5)
    with pytest.raises(Exception, match="stopped"):
        write_table(new.mapInArrow(stop, "id long"), path)
    for rows in (3, 4):
        write_table(spark.range(rows), path)
        with pytest.raises(Exception, match="stopped"):
            write_table(new.mapInArrow(stop, "id long"), path)
        assert read_table(spark, path).count() == rows
    write_table(new, path)
    assert read_table(spark, path).count() == 5
