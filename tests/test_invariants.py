"""Invariants of the layer builds on the odd sample."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from emporium.functions.baskets import parse_basket
from emporium.functions.casting import cast_columns
from emporium.plans import marts, silver
from emporium.sources.exports import ShopExports

AS_OF = "2026-02-26"


@pytest.fixture(scope="module")
def exports(spark, odd_dir):
    return ShopExports(spark, odd_dir)


def test_lines_equal_sum_of_basket_sizes(exports):
    sizes = exports.orders.select(F.size(parse_basket("product_metadata")).alias("n")).where(
        "n > 0").agg(F.sum("n")).first()[0]
    assert silver.order_lines(exports.orders).count() == sizes


def test_ranking_has_every_customer_once_and_gapless_ranks(exports):
    customers = silver.clean_customers(exports.customers)
    ranking = marts.customer_rank(customers, silver.line_items(exports.orders), AS_OF)
    rows = ranking.collect()
    ids = [r.customer_id for r in rows]
    assert len(ids) == len(set(ids)) == customers.count()
    ranks = sorted({r.customer_rank_by_revenue for r in rows})
    assert ranks == list(range(1, len(ranks) + 1))
    by_rank = {}
    for r in rows:
        by_rank.setdefault(r.customer_rank_by_revenue, set()).add(r.total_spent)
    assert all(len(v) == 1 for v in by_rank.values())
    spends = [by_rank[k].pop() for k in ranks]
    present = [s for s in spends if s is not None]
    assert present == sorted(present, reverse=True)


def test_marts_do_not_depend_on_input_partitioning(exports):
    def marts_of(orders, customers, products):
        lines = silver.line_items(orders)
        ranking = marts.customer_rank(silver.clean_customers(customers), lines, AS_OF)
        sales = marts.product_sales(silver.clean_products(products), lines)
        measures = ["customer_id", "total_orders", "total_spent", "customer_rank_by_revenue"]
        return (Counter(map(tuple, ranking.select(measures).collect())),
                Counter(map(tuple, sales.collect())))

    plain = marts_of(exports.orders, exports.customers, exports.products)
    shuffled = marts_of(exports.orders.repartition(13), exports.customers.repartition(5),
                        exports.products.repartition(3))
    assert plain == shuffled


def test_strict_casts_refuse_invalid_text(spark):
    df = spark.createDataFrame([("12",), ("x1",)], "v string")
    assert [r.v for r in cast_columns(df, {"v": "int"}).collect()] == [12, None]
    with pytest.raises(Exception):
        cast_columns(df, {"v": "int"}, strict=True).collect()


def test_survivor_order_and_repeatable_keys(spark, exports):
    customers = silver.clean_customers(exports.customers, prefer=F.col("first_join_date"))
    latest = exports.customers.groupBy(F.col("customer_id").cast("int").alias("customer_id")).agg(
        F.max(F.col("first_join_date").try_cast("date")).alias("latest"))
    joined = customers.join(latest, "customer_id")
    assert joined.where(~F.col("first_join_date").eqNullSafe(F.col("latest"))).count() == 0
    order = [F.col("created_at"), F.col("booking_id"), F.col("product_metadata")]
    one = silver.order_lines(exports.orders, order=order)
    two = silver.order_lines(exports.orders.repartition(7), order=order)
    key = ["booking_id", "created_at", "transaction_id"]
    assert Counter(map(tuple, one.select(key).collect())) == Counter(
        map(tuple, two.select(key).collect()))


def test_customer_survivors_do_not_depend_on_input_split(exports):
    one = Counter(map(tuple, silver.clean_customers(exports.customers).collect()))
    two = Counter(map(tuple, silver.clean_customers(exports.customers.repartition(11)).collect()))
    assert one == two
