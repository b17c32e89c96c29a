"""Approximate reports within their stated error, and reports over the cleaned customers
checked against brute force over the same cleaned rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from emporium import jobs
from emporium.functions.timeparts import parse_instant, utc_date
from emporium.functions.casting import cast_columns
from emporium.plans import customers, marts, orders, silver
from emporium.sources.exports import ShopExports


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_distinct_buyers_estimate_within_bounds(spark, folder):
    raw = ShopExports(spark, folder).orders
    exact = {r.d: r.n for r in raw.where(marts.is_success()).groupBy(
        utc_date(parse_instant("created_at")).alias("d")).agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    estimate = {r.order_date: r.buyers_estimate
                for r in orders.distinct_buyers_daily_approx(raw).collect()}
    assert set(estimate) == set(exact)
    errors = [abs(estimate[d] - n) / n for d, n in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_are_data_values_near_their_rank(spark, folder):
    raw = ShopExports(spark, folder).orders
    totals = defaultdict(list)
    for r in orders.successful_orders(raw).where(F.col("amount").isNotNull()).select(
            "payment_method", "amount").collect():
        totals[r.payment_method].append(r.amount)
    got = {r.payment_method: r for r in orders.order_amount_quantiles(raw).collect()}
    assert set(got) == set(totals)
    for method, values in totals.items():
        values.sort()
        n = len(values)
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[method][column]
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            target = math.ceil(q * n)
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def smallest_traits(exports, *names):
    """Per customer the smallest values of the columns among its records, NULL last."""
    typed = cast_columns(exports.customers, silver.CUSTOMER_TYPES)
    found = {}
    for row in typed.select("customer_id", *names).collect():
        found.setdefault(row.customer_id, []).append(row)
    return {key: min(rows, key=lambda row: [(row[n] is None, row[n] or 0) for n in names])
            for key, rows in found.items()}


def test_sales_by_device_match_brute_force(spark, folder):
    exports = ShopExports(spark, folder)
    people = smallest_traits(exports, "device_type")
    ok_orders = orders.successful_orders(exports.orders).select(
        "customer_id", "amount", "created_ts").collect()
    device = defaultdict(lambda: [0, 0.0, set()])
    for o in ok_orders:
        person = people.get(o.customer_id)
        if person is None:
            continue
        cell = device[person.device_type]
        cell[0] += 1
        cell[1] += o.amount or 0.0
        cell[2].add(o.customer_id)
    got = {r.device_type: (r.orders, r.revenue, r.buyers)
           for r in jobs.sales_by_device(spark, folder).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in device.items()}


def test_customer_profile_joins_the_customer_reports(spark, data_root):
    folder = f"{data_root}/odd"
    profile = {r.customer_id: r for r in jobs.customer_profile(spark, folder).collect()}
    per_order = {r.customer_id: r for r in jobs.customer_rank_per_order(spark, folder).collect()}
    segments = {int(r.customer_id): r.segment
                for r in jobs.customer_rfm_segments(spark, folder).collect()}
    clusters = {int(r.customer_id): r.cluster_id
                for r in jobs.customer_identity_clusters(spark, folder).collect()}
    assert set(profile) == set(per_order)
    for cid, row in profile.items():
        assert row.total_orders == per_order[cid].total_orders
        assert row.segment == segments.get(cid)
        assert row.cluster_id == clusters.get(cid)


def test_customers_without_orders_match_reference(spark, data_root):
    from tests.compare import duck_connection

    folder = f"{data_root}/odd"
    got = {(r.customer_id, r.attempted_order)
           for r in jobs.customers_without_orders(spark, folder).collect()}
    expected = set(duck_connection(folder).sql(customers.CUSTOMERS_WITHOUT_ORDERS_SQL).fetchall())
    assert got == expected


def _whole_years(birth, day):
    return day.year - birth.year - ((day.month, day.day) < (birth.month, birth.day))


def test_age_bands_province_and_distance_match_brute_force(spark, data_root):
    folder = f"{data_root}/odd"
    exports = ShopExports(spark, folder)
    people = smallest_traits(exports, "birthdate", "gender")
    ok = orders.successful_orders(exports.orders).select(
        "customer_id", "amount", F.col("created_ts")).collect()

    bands = defaultdict(lambda: [0, 0.0, set()])
    for o in ok:
        p = people.get(o.customer_id)
        if p is None:
            continue
        if p.birthdate is None:
            band = "unknown"
        else:
            age = _whole_years(p.birthdate, o.created_ts.date())
            band = next((label for upper, label in customers.AGE_BANDS if age < upper), "55+")
        cell = bands[(band, p.gender)]
        cell[0] += 1
        cell[1] += o.amount or 0.0
        cell[2].add(o.customer_id)
    got = {(r.age_band, r.gender): (r.orders, r.revenue, r.buyers)
           for r in jobs.sales_by_age_band(spark, folder).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in bands.items()}

    clean = silver.clean_customers(exports.customers)
    people = smallest_traits(exports, "home_country", "home_location")
    ranking = marts.customer_rank(clean, silver.line_items(exports.orders), "2026-02-26")
    rows = ranking.collect()
    provinces = defaultdict(lambda: [0, 0, 0.0])
    for r in rows:
        cell = provinces[people[r.customer_id][1:]]
        cell[0] += 1
        cell[1] += r.total_orders > 0
        cell[2] += r.total_spent or 0.0
    got = {(r.home_country, r.home_location): (r.customers, r.buyers, r.total_spent)
           for r in jobs.sales_by_province(spark, folder).collect()}
    assert got == {k: tuple(v) for k, v in provinces.items()}

    people = smallest_traits(exports, "home_location_lat", "home_location_long")
    distances = {(r.booking_id, r.created_at): (r.customer_id, r.distance_km)
                 for r in jobs.shipment_distance(spark, folder).collect()}
    raw = orders.distinct_orders(exports.orders).collect()
    expected = {}
    for o in raw:
        p = people.get(o.customer_id)
        if p is None:
            continue
        try:
            lat2, lon2 = float(o.shipment_location_lat), float(o.shipment_location_long)
        except (TypeError, ValueError):
            lat2 = lon2 = None
        coords = (p.home_location_lat, p.home_location_long, lat2, lon2)
        if any(c is None or math.isnan(c) for c in coords):
            d = None
        else:
            la1, lo1, la2, lo2 = map(math.radians, coords)
            h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin(
                (lo2 - lo1) / 2) ** 2
            d = 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))
        expected[(o.booking_id, o.created_at)] = (o.customer_id, d)
    assert len(distances) == len(expected)
    for key, (cid, d) in expected.items():
        got_cid, got_d = distances[(key[0], parse_time(key[1]))]
        assert got_cid == cid
        assert (got_d is None) == (d is None), (key, got_d, d)
        assert d is None or abs(got_d - d) < 1e-6


def parse_time(text):
    import datetime as dt
    return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%fZ")


def test_preview_is_ten_input_rows(spark, data_root):
    from collections import Counter

    exports = ShopExports(spark, f"{data_root}/odd")
    rows = Counter(map(tuple, exports.orders.collect()))
    preview = Counter(map(tuple, orders.preview_orders(exports.orders).collect()))
    assert sum(preview.values()) == 10
    assert all(rows[r] >= n for r, n in preview.items())
