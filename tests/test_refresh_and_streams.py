"""The full refresh and the streaming jobs against the batch builds."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from emporium.plans import checks, marts, orders, refresh, silver
from emporium.sources.exports import ShopExports
from emporium.sources.versions import VersionedTables
from emporium.streaming import orders as streams
from tests.compare import differences


def test_full_refresh_twice_gives_same_tables(spark, odd_dir, tmp_path):
    exports = ShopExports(spark, odd_dir)
    root = str(tmp_path / "lake")
    first = {r.table_name: r.row_count for r in refresh.full_refresh(
        exports, root, "emporium_refresh_test", "2026-02-26").collect()}
    second = {r.table_name: r.row_count for r in refresh.full_refresh(
        exports, root, "emporium_refresh_test", "2026-02-26").collect()}
    assert first == second
    assert set(first) == set(refresh.LAYER_TABLES)
    assert first["bronze_transactions"] == exports.orders.count()
    assert first["silver_customer"] == exports.customers.select("customer_id").distinct().count()
    tables = VersionedTables(spark, root)
    lines = tables.read("silver_transactions")
    assert first["silver_transactions"] == silver.order_lines(exports.orders).count()
    gold = tables.read("gold_product_sales")
    expected = marts.product_sales(silver.clean_products(exports.products), lines)
    assert Counter(map(tuple, gold.collect())) == Counter(map(tuple, expected.collect()))
    assert spark.table("emporium_refresh_test.gold_customer_rank").count() == first[
        "gold_customer_rank"]
    top = spark.sql("SELECT product_id, sum(total_quantity_sold) AS units "
                    "FROM emporium_refresh_test.gold_product_sales GROUP BY product_id "
                    "ORDER BY units DESC, product_id LIMIT 5").collect()
    assert len(top) == 5 and top[0].units >= top[-1].units


def _land(spark, odd_dir, landing, parts):
    rows = ShopExports(spark, odd_dir).orders
    for i in parts:
        rows.where(F.abs(F.xxhash64("booking_id", "created_at", "total_amount")) % 3 == i
                   ).coalesce(1).write.mode("append").parquet(landing)


def test_order_line_stream_resumes_without_loss_or_repeats(spark, odd_dir, tmp_path):
    landing, cp = str(tmp_path / "landing"), str(tmp_path / "cp")
    lines_t, quarantine_t = str(tmp_path / "lines"), str(tmp_path / "quarantine")
    _land(spark, odd_dir, landing, [0])
    streams.start_order_lines(spark, landing, lines_t, quarantine_t, cp,
                              max_files_per_trigger=1).awaitTermination()
    _land(spark, odd_dir, landing, [1, 2])
    streams.start_order_lines(spark, landing, lines_t, quarantine_t, cp,
                              max_files_per_trigger=1).awaitTermination()
    raw = ShopExports(spark, odd_dir).orders
    got = streams.stored_order_lines(spark, lines_t)
    columns = [c for c in silver.LINE_COLUMNS if c != "transaction_id"]
    assert Counter(map(tuple, got.select(columns).collect())) == Counter(
        map(tuple, silver.order_lines(raw).select(columns).collect()))
    ids = got.groupBy("transaction_id").agg(F.count_distinct("booking_id", "created_at").alias("n"))
    assert ids.where("n > 1").count() == 0
    assert got.where("transaction_id <= 0").count() == 0
    quarantined = streams.read_batches(spark, quarantine_t).drop("batch_id")
    assert quarantined.count() == silver.orders_without_lines(raw).count()


def test_running_totals_streams_equal_batch(spark, odd_dir, tmp_path):
    landing = str(tmp_path / "landing")
    _land(spark, odd_dir, landing, [0, 1, 2])
    spend_t, sales_t, dedup_t, daily_t = (str(tmp_path / n) for n in ("s", "p", "d", "r"))
    streams.start_customer_spend(spark, landing, spend_t, str(tmp_path / "cp1"),
                                 max_files_per_trigger=1).awaitTermination()
    streams.start_product_sales(spark, landing, sales_t, str(tmp_path / "cp2"),
                                max_files_per_trigger=1).awaitTermination()
    streams.start_order_dedup(spark, landing, dedup_t, str(tmp_path / "cp3"),
                              max_files_per_trigger=1).awaitTermination()
    streams.start_daily_revenue(spark, landing, daily_t, str(tmp_path / "cp4"),
                                max_files_per_trigger=1).awaitTermination()
    raw = ShopExports(spark, odd_dir).orders
    lines = silver.order_lines(raw).where(marts.is_success())
    spend = lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("total_orders"),
                                             F.sum("total_amount").alias("total_spent"))
    got = streams.current_totals(spark, spend_t, ["customer_id"])
    assert Counter(map(tuple, got.select(spend.columns).collect())) == Counter(
        map(tuple, spend.collect()))
    sales = streams.current_totals(spark, sales_t, ["product_id"])
    assert sales.count() == lines.where("product_id is not null").select(
        "product_id").distinct().count()
    assert streams.passed_events(spark, dedup_t).count() == orders.distinct_orders(raw).count()
    daily = orders.daily_sales(raw).select("order_date", "orders", "revenue")
    got_daily = streams.current_totals(spark, daily_t, ["order_date"])
    assert Counter(map(tuple, got_daily.select(daily.columns).collect())) == Counter(
        map(tuple, daily.collect()))


def test_validated_lines_split_all_lines(spark, odd_dir):
    exports = ShopExports(spark, odd_dir)
    lines = silver.order_lines(exports.orders)
    checked = checks.checked_lines(lines, exports.customers, exports.products).cache()
    valid = checks.valid_lines(checked).count()
    quarantined = checks.quarantined_lines(checked).count()
    assert valid + quarantined == lines.count()
    assert checks.quarantined_lines(checked).where(F.size("failed_checks") == 0).count() == 0
    checked.unpersist()


def test_order_line_stream_failure_mid_batch_replays_without_repeats(spark, odd_dir, tmp_path,
                                                                     monkeypatch):
    landing, cp = str(tmp_path / "landing"), str(tmp_path / "cp")
    lines_t, quarantine_t = str(tmp_path / "lines"), str(tmp_path / "quarantine")
    _land(spark, odd_dir, landing, [0, 1, 2])
    real_write = streams._write_batch
    state = {"failed": False}

    def failing_write(df, table, batch_id):
        # Simulated crash: the lines of batch 1 are written, its quarantine is not.
        if table == quarantine_t and batch_id == 1 and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("simulated failure inside a micro-batch")
        real_write(df, table, batch_id)

    monkeypatch.setattr(streams, "_write_batch", failing_write)
    query = streams.start_order_lines(spark, landing, lines_t, quarantine_t, cp,
                                      max_files_per_trigger=1)
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert state["failed"]
    streams.start_order_lines(spark, landing, lines_t, quarantine_t, cp,
                              max_files_per_trigger=1).awaitTermination()
    raw = ShopExports(spark, odd_dir).orders
    columns = [c for c in silver.LINE_COLUMNS if c != "transaction_id"]
    got = streams.stored_order_lines(spark, lines_t).select(columns)
    assert Counter(map(tuple, got.collect())) == Counter(
        map(tuple, silver.order_lines(raw).select(columns).collect()))
    assert streams.read_batches(spark, quarantine_t).count() == silver.orders_without_lines(
        raw).count()


def test_full_refresh_from_csv_exports_matches_parquet(spark, odd_dir, tmp_path):
    parquet = ShopExports(spark, odd_dir)
    csv_dir = tmp_path / "csv"
    for name in ("shop_customers", "shop_products", "shop_orders"):
        parquet._read(name).coalesce(1).write.option("header", "true").csv(
            str(csv_dir / f"{name}.csv"))
    from_csv = refresh.full_refresh(ShopExports(spark, str(csv_dir), fmt="csv"),
                                    str(tmp_path / "lake_csv"), "emporium_csv_test",
                                    "2026-02-26")
    from_parquet = refresh.full_refresh(parquet, str(tmp_path / "lake_parquet"),
                                        "emporium_parquet_test", "2026-02-26")
    assert {r.table_name: r.row_count for r in from_csv.collect()} == {
        r.table_name: r.row_count for r in from_parquet.collect()}


def test_running_totals_stay_whole_in_a_bounded_number_of_parts(spark, tmp_path):
    table, latest = str(tmp_path / "totals"), {}
    for batch_id in range(9):
        changed = {key: 10 * batch_id + key for key in (batch_id, batch_id + 1, 0)}
        latest |= changed
        batch = spark.createDataFrame(list(changed.items()), "k int, total int")
        # A batch that stopped after its write is written again.
        for _ in range(2 if batch_id % 3 == 0 else 1):
            streams.write_totals(batch, table, batch_id, ["k"], merge_every=3)
        got = streams.current_totals(spark, table, ["k"]).collect()
        assert len(got) == len(latest) and dict(map(tuple, got)) == latest
    assert len(list((tmp_path / "totals").glob("part=*"))) <= 5


def test_ranking_stream_equals_the_batch_ranking(spark, odd_dir, tmp_path):
    exports = ShopExports(spark, odd_dir)
    customers = silver.clean_customers(exports.customers)
    for parts in ([0], [1, 2]):
        _land(spark, odd_dir, str(tmp_path / "landing"), parts)
        streams.start_customer_rank(
            spark, str(tmp_path / "landing"), customers, str(tmp_path / "measures"),
            str(tmp_path / "ranking"), str(tmp_path / "cp"),
            max_files_per_trigger=1).awaitTermination()
    got = streams.current_ranking(spark, str(tmp_path / "ranking"))
    expected = marts.customer_rank(customers, silver.line_items(exports.orders)).select(got.columns)
    assert "customer_rank_by_revenue" in got.columns
    assert not differences(got.collect(), expected.collect())


def test_csv_stream_refuses_a_file_with_its_columns_in_another_order(spark, odd_dir, tmp_path):
    orders = ShopExports(spark, odd_dir).orders
    orders.select(*reversed(orders.columns)).write.option("header", True).csv(
        str(tmp_path / "landing"))
    with pytest.raises(StreamingQueryException):
        streams.start_order_dedup(spark, str(tmp_path / "landing"), str(tmp_path / "out"),
                                  str(tmp_path / "cp"), fmt="csv").awaitTermination()
