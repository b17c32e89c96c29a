"""Purchase sequences, buyers over date ranges, orders with the customer record of their time, and
unrecovered payments, each against a plain Python version."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from emporium import jobs
from emporium.plans import buyer_counts, history, products, sequences, silver
from emporium.plans.marts import is_success
from emporium.sources.exports import ORDER_COLUMNS, ORDER_SCHEMA, ShopExports
from emporium.streaming import orders as streams


def follows(history: list[tuple], sequence: tuple[str, ...]) -> bool:
    """Whether the elements lie in ever later orders."""
    left = list(sequence)
    for _, bought in history:
        if left and left[0] in bought:
            left.pop(0)
    return not left


def test_purchase_sequences_match_brute_force(spark, odd_dir):
    exports, support = ShopExports(spark, odd_dir), 0.05
    lines = silver.line_items(exports.orders.where(is_success()))
    catalogue = silver.clean_products(exports.products)
    labels = defaultdict(list)
    for row in catalogue.where("sub_category is not null").collect():
        labels[row["product_id"]].append(row["sub_category"])
    bought = defaultdict(lambda: defaultdict(set))
    for row in lines.collect():
        if row["product_id"] in labels:
            bought[row["customer_id"]][row["created_at"]].add(min(labels[row["product_id"]]))
    buyers = [sorted(orders.items()) for orders in bought.values()]
    items = {(item,) for orders in buyers for _, held in orders for item in held}
    counts, level = {}, items
    while level:
        found = {seq: n for seq in level
                 if (n := sum(follows(orders, seq) for orders in buyers)) * 100 >= 5 * len(buyers)}
        counts |= found
        level = {seq + item for seq in found for item in items if item in counts}
    expected = {seq: (n, round(n / counts[seq[:-1]], 9)) for seq, n in counts.items() if len(seq) > 1}
    got = sequences.purchase_sequences(lines, catalogue, support).collect()
    assert len(got) == len(expected) > 0
    assert {tuple(r["sequence"]): (r["buyers"], round(r["confidence"], 9)) for r in got} == expected
    assert sequences.purchase_sequences(lines.limit(0), catalogue).count() == 0


def test_buyers_of_any_range_from_sketches_added_day_by_day(spark, odd_dir, tmp_path):
    exports, path = ShopExports(spark, odd_dir), str(tmp_path / "sketches")
    lines = silver.line_items(exports.orders.where(is_success()))
    catalogue = silver.clean_products(exports.products)
    # The middle year arrives twice.
    for years in ("created_at < '2020-01-01'", "created_at >= '2019-01-01'"):
        sketches = buyer_counts.add_buyers(lines.where(years), catalogue, path)
    assert sketches.count() == sketches.select("order_date", "category").distinct().count()
    exact = defaultdict(set)
    for row in products.category_lines(lines, catalogue).collect():
        for first, last in jobs.BUYER_RANGES:
            if first <= row["created_at"].date().isoformat() <= last:
                exact[first, last, row["category"]].add(row["customer_id"])
    got = {(str(r["from_date"]), str(r["to_date"]), r["category"]): r["buyers_estimate"]
           for r in buyer_counts.buyers_in_ranges(sketches, jobs.BUYER_RANGES).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(n - len(exact[key])) <= max(2, 0.05 * len(exact[key])) for key, n in got.items())


def orders_of(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(row.get(name) for name in ORDER_COLUMNS) for row in rows],
                                 ORDER_SCHEMA)


def test_orders_take_the_customer_record_of_their_time(spark):
    first, second = dt.date(2020, 1, 1), dt.date(2021, 1, 1)
    versions = spark.createDataFrame(
        [(1, first, second, "old@a.example"), (1, second, None, "new@a.example"),
         (2, second, None, None)],
        "customer_id long, valid_from date, valid_to date, email string").withColumns(
        {name: F.lit("x") for name in ("device_id", "device_type", "home_location")})
    times = [("a", 1, "2019-12-31T23:59:59.999999Z", None), ("b", 1, "2020-01-01T00:00:00Z", first),
             ("c", 1, "2020-12-31T23:59:59.999999Z", first), ("d", 1, "2021-01-01T00:00:00Z", second),
             ("e", 2, "2022-01-01T00:00:00Z", second), ("f", 3, "2022-01-01T00:00:00Z", None)]
    raw = orders_of(spark, [{"booking_id": booking, "customer_id": customer, "created_at": at}
                            for booking, customer, at, _ in times * 2])
    got = history.orders_with_customer_version(raw, versions).collect()
    assert len(got) == len(times)
    assert {r["booking_id"]: r["valid_from"] for r in got} == {row[0]: row[3] for row in times}
    assert {r["booking_id"]: r["email"] for r in got if r["email"]} == {
        "b": "old@a.example", "c": "old@a.example", "d": "new@a.example"}


def test_late_payments_withdraw_a_report(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "attempts")
    row = dict(customer_id=1, payment_method="Card", total_amount="12.5")
    day = "2022-01-0{}T{}Z".format
    batches = [
        # Still open: a day has not passed since any failure.
        ([("a", day(1, "10:00:00"), "Failed"), ("b", day(1, "11:00:00"), "Failed")], set()),
        ([("c", day(2, "11:00:00"), "Success"), ("b", day(1, "11:00:00"), "Failed")], {"a", "b"}),
        # Success after exactly a day, and one a second too late.
        ([("a", day(2, "10:00:00"), "Success"), ("b", day(2, "11:00:01"), "Success")], {"b"}),
        # An earlier failure moves the day, so the success of "a" no longer counts.
        ([("a", day(1, "09:00:00"), "Failed"), ("b", day(1, "12:00:00"), "Success")], {"a"}),
    ]
    for rows, expected in batches:
        orders_of(spark, [row | dict(booking_id=booking, created_at=at, payment_status=status)
                          for booking, at, status in rows]).write.mode("append").parquet(landing)
        streams.start_payment_attempts(spark, landing, table, str(tmp_path / "cp")).awaitTermination()
        got = streams.unrecovered_payments(spark, table).collect()
        assert {r["booking_id"] for r in got} == expected and len(got) == len(expected)
    assert got[0]["failed_at"].minute == 0 and got[0]["total_amount"] == pytest.approx(12.5)
