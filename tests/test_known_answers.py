"""Small hand-built exports with known marts: duplicates, a NULL name, a failed order, an
unknown product and customer, baskets that parse to nothing and spend ties."""

from __future__ import annotations

import datetime as dt

import pytest

from emporium.plans import marts, silver
from emporium.sources.exports import CUSTOMER_SCHEMA, ORDER_SCHEMA, PRODUCT_SCHEMA

AS_OF = "2026-02-26"


def _customer(cid, first, last, joined):
    return (cid, first, last, f"u{cid}", f"user{cid}@example.com", "F", "1990-01-01", "iOS",
            f"d{cid}", "v1", "1.5", "100.5", "Province", "Country", joined)


def _product(pid, gender, sub, article, colour, usage):
    return (pid, gender, "Apparel", sub, article, colour, "Summer", "2012", usage, f"name {pid}")


def _order(n, customer, status, total, basket):
    return (f"2022-01-0{n}T00:00:00Z", customer, f"b{n}", f"s{n}", basket, "Wallet", status,
            "0", None, "0", f"2022-01-0{n}T12:00:00Z", "1.0", "100.0", str(total))


def _items(*items):
    return "[" + ", ".join(
        f"{{'product_id': {p}, 'quantity': {q}, 'item_price': {v}}}" for p, q, v in items) + "]"


@pytest.fixture(scope="module")
def exports(spark):
    customers = spark.createDataFrame([
        _customer(1, "Ana", "Reed", "2020-01-01"),
        _customer(1, "Ana", "Reed", "2020-01-01"),
        _customer(2, "Ben", None, "2020-01-01"),
        _customer(3, "Cam", "Hale", "2021-06-01"),
        _customer(4, "Dee", "Moss", "2022-07-31"),
        _customer(5, "Eli", "Ward", "2020-01-01"),
    ], CUSTOMER_SCHEMA)
    products = spark.createDataFrame([
        _product(10, "Men", "Perfumes", "Tshirts", "NA", "Casual"),
        _product(20, "Girls", "Skin", "Ipad", "Blue", "NA"),
        _product(30, "Unisex", "Topwear", "Key chain", "Red", "Sports"),
        _product(40, None, "Dress", "Shirts", "na", None),
    ], PRODUCT_SCHEMA)
    orders = spark.createDataFrame([
        _order(1, 1, "Success", 500, _items((10, 2, 100), (20, 1, 300))),
        _order(2, 1, "Success", 100, _items((10, 1, 100))),
        _order(3, 2, "Success", 300, _items((20, 1, 300))),
        _order(4, 3, "Failed", 50, _items((30, 1, 50))),
        _order(5, 5, "Success", 300, _items((99, 3, 100))),
        _order(6, 4, "Success", 70, "[]"),
        _order(7, 4, "Success", 80, "oops"),
        _order(8, 9, "Success", 100, _items((10, 1, 100))),
    ], ORDER_SCHEMA)
    return customers, products, orders


def test_order_lines_expand_baskets(exports):
    _, _, orders = exports
    lines = silver.order_lines(orders).collect()
    assert len(lines) == 7
    assert len({r.transaction_id for r in lines}) == 6
    assert all(r.transaction_id > 0 for r in lines)
    by_booking = {}
    for r in lines:
        by_booking.setdefault(r.booking_id, set()).add(r.transaction_id)
    assert all(len(ids) == 1 for ids in by_booking.values())
    assert "b6" not in by_booking and "b7" not in by_booking


def test_clean_products_recodes(exports):
    _, products, _ = exports
    rows = {r.product_id: r for r in silver.clean_products(products).collect()}
    assert (rows[10].gender, rows[10].sub_category, rows[10].article_type,
            rows[10].base_colour) == ("M", "Fragrances", "T-Shirts", None)
    assert (rows[20].gender, rows[20].sub_category, rows[20].article_type,
            rows[20].usage) == ("F", "Skin Care", "iPad", None)
    assert (rows[30].gender, rows[30].article_type) == ("U", "Key Chain")
    assert (rows[40].gender, rows[40].sub_category, rows[40].base_colour,
            rows[40].usage) == ("Undefined", "Dresses", "na", None)
    assert rows[20].year == 2012


def test_clean_customers_one_row_per_id_with_name(exports):
    customers, _, _ = exports
    rows = silver.clean_customers(customers).collect()
    assert sorted(r.customer_id for r in rows) == [1, 2, 3, 4, 5]
    names = {r.customer_id: r.name for r in rows}
    assert names[1] == "Ana Reed" and names[2] is None
    assert rows[0]["birthdate"] == dt.date(1990, 1, 1)


def test_customer_rank_known_answer(exports):
    customers, _, orders = exports
    ranking = marts.customer_rank(silver.clean_customers(customers), silver.order_lines(orders),
                                  AS_OF)
    got = {r.customer_id: r for r in ranking.collect()}
    assert list(ranking.columns) == marts.CUSTOMER_RANK_COLUMNS
    expected = {
        1: ("Ana Reed", 3, 1100.0, 1100.0 / 3, 1, 2, 2248, 1),
        2: (None, 1, 300.0, 300.0, 3, 3, 2248, 2),
        5: ("Eli Ward", 1, 300.0, 300.0, 5, 5, 2248, 2),
        3: ("Cam Hale", 0, 0.0, None, None, None, 1731, 3),
        4: ("Dee Moss", 0, 0.0, None, None, None, 1306, 3),
    }
    assert set(got) == set(expected)
    for cid, (name, n, spent, avg, first, last, days, rank) in expected.items():
        row = got[cid]
        assert row.name == name
        assert row.total_orders == n
        assert row.total_spent == spent
        assert row.avg_ticket == pytest.approx(avg) if avg is not None else row.avg_ticket is None
        assert (row.first_purchase_date.day if first else None) == first
        assert (row.last_purchase_date.day if last else None) == last
        assert row.customer_lifetime_days == days
        assert row.customer_rank_by_revenue == rank


def test_product_sales_known_answer(exports):
    _, products, orders = exports
    sales = marts.product_sales(silver.clean_products(products), silver.order_lines(orders))
    got = {r.product_id: (r.total_quantity_sold, r.total_revenue, r.total_orders)
           for r in sales.collect()}
    assert got == {10: (4, 700.0, 3), 20: (2, 800.0, 2)}


def test_product_sales_counts_each_listing_of_a_repeated_id(spark, exports):
    _, products, orders = exports
    doubled = products.unionByName(products.where("id = 20"))
    sales = marts.product_sales(silver.clean_products(doubled), silver.order_lines(orders))
    got = {r.product_id: (r.total_quantity_sold, r.total_revenue, r.total_orders)
           for r in sales.collect()}
    assert got[20] == (4, 1600.0, 4)


def test_top_lists_order_by_measure_then_key(exports):
    customers, products, orders = exports
    ranking = marts.customer_rank(silver.clean_customers(customers), silver.order_lines(orders),
                                  AS_OF)
    top = marts.top_customers(ranking, k=3).orderBy("position").collect()
    assert [(r.position, r.customer_id) for r in top] == [(1, 1), (2, 2), (3, 5)]
    sales = marts.product_sales(silver.clean_products(products), silver.order_lines(orders))
    best = marts.top_products(sales).orderBy("position").collect()
    assert [r.product_id for r in best] == [10, 20]
