"""Visits cut from the page log, and copies of the exports without identities."""

from __future__ import annotations

import glob
import hashlib

import pytest

from emporium.plans.sharing import share_exports
from emporium.plans.visits import visits_with_orders
from emporium.sources.exports import ORDER_SCHEMA, VIEW_SCHEMA, ShopExports
from emporium.sources.tables import read_table


def test_visits_end_after_half_an_hour_without_a_page(spark):
    def view(time, product=1, action="view", customer=7):
        return (f"2022-01-{time}Z", customer, product, action)

    def order(booking, time, amount="10", status="Success", customer=7):
        row = dict.fromkeys(ORDER_SCHEMA.fieldNames())
        return tuple((row | {"created_at": f"2022-01-{time}Z", "customer_id": customer,
                             "booking_id": booking, "payment_status": status,
                             "total_amount": amount}).values())

    views = [
        view("01T23:50:00"), view("01T23:50:00"), view("01T23:50:00", 2), view("02T00:20:00", None),
        view("02T00:50:01"), view("02T00:50:01", 1, None),
        view("01T23:55:00", customer=8), ("soon", 8, 1, "view")]
    orders = [
        order("a", "01T23:50:00"), order("a", "01T23:50:00"), order("b", "02T00:50:00", "x"),
        order("c", "02T01:20:01", "2.5"), order("d", "02T01:20:02"),
        order("e", "02T00:00:00", status="Failed"), order("f", "01T23:49:59"), order("g", "02T00:00:00", customer=9)]
    found = visits_with_orders(spark.createDataFrame(views, VIEW_SCHEMA),
                               spark.createDataFrame(orders, ORDER_SCHEMA))
    rows = found.drop("started_at", "ended_at").collect()
    assert sorted(map(tuple, rows)) == [
        (7, 2, 1, 1, 2.5), (7, 3, 2, 2, 10.0), (8, 1, 1, 0, 0.0)]


def test_no_visits_without_views(spark):
    found = visits_with_orders(spark.createDataFrame([], VIEW_SCHEMA),
                               spark.createDataFrame([], ORDER_SCHEMA))
    assert found.collect() == []


def test_shared_copies_link_and_hide_identities(spark, odd_dir, tmp_path):
    exports, secret = ShopExports(spark, odd_dir), "made up for this test"
    orders = share_exports(exports, str(tmp_path), secret)
    customers = read_table(spark, f"{tmp_path}/customers")
    assert customers.count() == exports.customers.count()
    assert orders.count() == exports.orders.count()
    assert orders.join(customers, "customer_key", "left_semi").count() == exports.orders.join(
        exports.customers, "customer_id", "left_semi").count()
    row = exports.orders.where("session_id is not null").first()
    keys = [hashlib.sha256(f"{secret}:{value}".encode()).hexdigest()
            for value in (row.customer_id, row.booking_id, row.session_id)]
    assert orders.where(orders.customer_key == keys[0]).where(
        orders.booking_key == keys[1]).where(orders.session_key == keys[2]).count()
    kept = {value for name in orders.columns for (value,) in orders.select(name).distinct().collect()}
    ids = {value for name in ("booking_id", "session_id")
           for (value,) in exports.orders.select(name).distinct().collect()}
    assert kept & ids <= {None}
    files = [name for name in glob.glob(f"{tmp_path}/**", recursive=True) if name.endswith(
        (".parquet", ".json"))]
    assert files and not any(secret.encode() in open(name, "rb").read() for name in files)


def test_sharing_without_a_secret_is_refused(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="secret"):
        share_exports(ShopExports(spark, odd_dir), str(tmp_path), "")
