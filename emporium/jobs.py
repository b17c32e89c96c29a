"""One entry point per table or report.

Each function takes a session and the folder holding the raw exports (``shop_customers``,
``shop_products``, ``shop_orders`` and, for visits, ``shop_views``) and returns the result as a
DataFrame. Jobs that write tables put them under :func:`emporium.session.output_root`, one
folder per job, and publish them in :func:`emporium.session.database_name`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import (bronze, buyer_counts, checks, customers, marts, models, orders, products,
                            refresh, retention, sequences, sharing, silver, visits)
from emporium.session import database_name, output_root, scratch_path
from emporium.sources.exports import ShopExports
from emporium.sources.tables import read_table, save_layer, write_table

# Dates the reports are pinned to, so that their results do not move with the clock.
RANK_AS_OF = "2026-02-26"
ACTIVITY_AS_OF = "2022-08-01"
CAMPAIGN_AS_OF = "2022-05-01T00:00:00Z"

# A month, the months of a year so far, three whole years, and everything.
BUYER_RANGES = [("2022-07-01", "2022-07-31"), ("2022-01-01", "2022-07-31"),
                ("2019-01-01", "2021-12-31"), ("2016-08-07", "2022-07-31")]


def _job_root(spark: SparkSession, job: str) -> str:
    return f"{output_root(spark)}/{job}"


def _published(spark: SparkSession, table: str) -> str:
    return f"{database_name(spark)}.{table}"


# Bronze -------------------------------------------------------------------------------------

def land_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the customer export as the bronze customer table."""
    target = refresh.table_path(_job_root(spark, "land_customers"), "bronze_customer")
    return bronze.land(ShopExports(spark, source_dir).customers, target)


def land_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the product catalogue as the bronze product table."""
    target = refresh.table_path(_job_root(spark, "land_products"), "bronze_product")
    return bronze.land(ShopExports(spark, source_dir).products, target)


def land_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the order export as the bronze transactions table."""
    target = refresh.table_path(_job_root(spark, "land_orders"), "bronze_transactions")
    return bronze.land(ShopExports(spark, source_dir).orders, target)


# Silver -------------------------------------------------------------------------------------

def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and publish the silver customer table."""
    df = silver.clean_customers(ShopExports(spark, source_dir).customers)
    path = refresh.table_path(_job_root(spark, "clean_customers"), "silver_customer")
    return save_layer(df, path, name=_published(spark, "silver_customer"))


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and publish the silver product table."""
    df = silver.clean_products(ShopExports(spark, source_dir).products)
    path = refresh.table_path(_job_root(spark, "clean_products"), "silver_product")
    return save_layer(df, path, name=_published(spark, "silver_product"))


def order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and publish the silver order-line table."""
    df = silver.order_lines(ShopExports(spark, source_dir).orders)
    path = refresh.table_path(_job_root(spark, "order_lines"), "silver_transactions")
    return save_layer(df, path, name=_published(spark, "silver_transactions"))


# Gold ---------------------------------------------------------------------------------------

def customer_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and publish the gold customer ranking (as of the pinned rank date)."""
    exports = ShopExports(spark, source_dir)
    df = marts.customer_rank(silver.clean_customers(exports.customers),
                             silver.line_items(exports.orders), RANK_AS_OF)
    path = refresh.table_path(_job_root(spark, "customer_rank"), "gold_customer_rank")
    return save_layer(df, path, name=_published(spark, "gold_customer_rank"))


def product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and publish the gold product sales mart."""
    exports = ShopExports(spark, source_dir)
    df = marts.product_sales(silver.clean_products(exports.products),
                             silver.line_items(exports.orders))
    path = refresh.table_path(_job_root(spark, "product_sales"), "gold_product_sales")
    return save_layer(df, path, name=_published(spark, "gold_product_sales"))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty highest-spending customers of the ranking."""
    exports = ShopExports(spark, source_dir)
    ranking = marts.customer_rank(silver.clean_customers(exports.customers),
                                  silver.line_items(exports.orders), RANK_AS_OF)
    return marts.top_customers(ranking)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifty best-selling products by units."""
    exports = ShopExports(spark, source_dir)
    sales = marts.product_sales(silver.clean_products(exports.products),
                                silver.line_items(exports.orders))
    return marts.top_products(sales)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all eight layer tables and report their row counts."""
    return refresh.full_refresh(ShopExports(spark, source_dir),
                                _job_root(spark, "full_refresh"),
                                database_name(spark, "emporium") + "_refresh", RANK_AS_OF)


# Order reports ------------------------------------------------------------------------------

def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per UTC day: successful and failed orders, revenue and buyers."""
    return orders.daily_sales(ShopExports(spark, source_dir).orders)


def payment_method_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and amounts per payment method and outcome, with shares."""
    return orders.payment_method_mix(ShopExports(spark, source_dir).orders)


def promo_code_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per promo code: successful orders, buyers, discount and revenue."""
    return orders.promo_code_usage(ShopExports(spark, source_dir).orders)


def payment_failure_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly payment failure rate per payment method."""
    return orders.payment_failure_trend(ShopExports(spark, source_dir).orders)


def shipping_window_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per shipment fee: hours from order to delivery deadline."""
    return orders.shipping_window_stats(ShopExports(spark, source_dir).orders)


def delivery_grid_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful orders and revenue per one-degree delivery cell."""
    return orders.delivery_grid_density(ShopExports(spark, source_dir).orders)


def multi_order_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """App sessions that placed more than one booking."""
    return orders.multi_order_sessions(ShopExports(spark, source_dir).orders)


def duplicate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bookings held by more than one order row."""
    return orders.duplicate_orders(ShopExports(spark, source_dir).orders)


def payment_retry_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per payment method: failed bookings and later recoveries."""
    return orders.payment_retry_recovery(ShopExports(spark, source_dir).orders)


def order_total_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose total differs from basket value plus fee minus promo."""
    return orders.order_total_mismatch(ShopExports(spark, source_dir).orders)


def basket_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of orders per basket size."""
    return orders.basket_size_histogram(ShopExports(spark, source_dir).orders)


def order_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeatable consecutive keys for every raw order row in event-time order."""
    return orders.order_keys(ShopExports(spark, source_dir).orders)


def distinct_buyers_daily_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct successful buyers per day."""
    return orders.distinct_buyers_daily_approx(ShopExports(spark, source_dir).orders)


def order_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate order-total percentiles per payment method."""
    return orders.order_amount_quantiles(ShopExports(spark, source_dir).orders)


def preview_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Any ten raw order rows."""
    return orders.preview_orders(ShopExports(spark, source_dir).orders)


# Customer reports ---------------------------------------------------------------------------

def _clean_customers(exports: ShopExports) -> DataFrame:
    return silver.clean_customers(exports.customers)


def customer_rank_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ranking with each successful order counted once."""
    exports = ShopExports(spark, source_dir)
    return customers.customer_rank_per_order(_clean_customers(exports), exports.orders)


def sales_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, buyers and ranked spend per country and province."""
    exports = ShopExports(spark, source_dir)
    return customers.sales_by_province(marts.with_line_measures(
        customers.customer_traits(exports.customers, "home_country", "home_location"),
        marts.customer_line_measures(silver.line_items(exports.orders))))


def sales_by_device(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful orders, revenue and buyers per device type."""
    exports = ShopExports(spark, source_dir)
    return customers.sales_by_device(
        customers.customer_traits(exports.customers, "device_type"), exports.orders)


def sales_by_age_band(spark: SparkSession, source_dir: str) -> DataFrame:
    """Successful orders, revenue and buyers by age band and gender."""
    exports = ShopExports(spark, source_dir)
    return customers.sales_by_age_band(
        customers.customer_traits(exports.customers, "birthdate", "gender"), exports.orders)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention of first-purchase cohorts."""
    return customers.cohort_retention(ShopExports(spark, source_dir).orders)


def lapsed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers without a successful purchase in the 180 days before the activity date."""
    exports = ShopExports(spark, source_dir)
    return customers.lapsed_customers(_clean_customers(exports), exports.orders, ACTIVITY_AS_OF)


def customer_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and spend scores of every buyer."""
    return customers.customer_rfm_segments(ShopExports(spark, source_dir).orders,
                                           ACTIVITY_AS_OF)


def customer_running_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order number and cumulative spend of every successful order."""
    return customers.customer_running_spend(ShopExports(spark, source_dir).orders)


def purchase_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean and longest gap between successive orders of repeat buyers."""
    return customers.purchase_intervals(ShopExports(spark, source_dir).orders)


def new_vs_returning_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and buyers, first-time versus returning."""
    return customers.new_vs_returning_revenue(ShopExports(spark, source_dir).orders)


def shipment_distance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distance from each order's delivery point to its buyer's home."""
    exports = ShopExports(spark, source_dir)
    return customers.shipment_distance(
        customers.customer_traits(exports.customers, "home_location_lat", "home_location_long"),
        exports.orders)


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts linked through shared devices or emails."""
    return customers.customer_identity_clusters(ShopExports(spark, source_dir).customers)


def customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer ids exported with conflicting records."""
    return customers.customer_versions(ShopExports(spark, source_dir).customers)


def _category_lines(exports: ShopExports) -> DataFrame:
    lines = products.catalogue_lines(exports.orders, exports.products)
    return products.category_lines(lines, silver.clean_products(exports.products))


def customer_favourite_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each buyer's top category by units."""
    exports = ShopExports(spark, source_dir)
    return customers.customer_favourite_category(_category_lines(exports))


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per customer from the customer reports."""
    exports = ShopExports(spark, source_dir)
    clean = _clean_customers(exports)
    return customers.customer_profile(
        clean,
        customers.customer_rank_per_order(clean, exports.orders),
        customers.customer_favourite_category(_category_lines(exports)),
        customers.customer_rfm_segments(exports.orders, ACTIVITY_AS_OF),
        customers.customer_identity_clusters(exports.customers))


# Product reports ----------------------------------------------------------------------------

def product_sales_line_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: units, item revenue and orders, each order once."""
    exports = ShopExports(spark, source_dir)
    return products.product_sales_line_value(
        products.catalogue_lines(exports.orders, exports.products))


def category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, item revenue, orders and products per category and sub-category."""
    exports = ShopExports(spark, source_dir)
    return products.category_sales(products.catalogue_lines(exports.orders, exports.products),
                                   silver.clean_products(exports.products))


def monthly_category_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, item revenue and orders per month and top category."""
    exports = ShopExports(spark, source_dir)
    return products.monthly_category_sales(
        products.catalogue_lines(exports.orders, exports.products),
        silver.clean_products(exports.products))


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best-selling products of each top category."""
    exports = ShopExports(spark, source_dir)
    line_value = products.product_sales_line_value(
        products.catalogue_lines(exports.orders, exports.products))
    return products.top_products_per_category(line_value, silver.clean_products(exports.products))


def product_price_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: price range, distinct prices and first and last sale."""
    return products.product_price_range(ShopExports(spark, source_dir).orders)


def product_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together in at least three orders."""
    return products.product_pairs(ShopExports(spark, source_dir).orders)


def similar_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products most often bought with each product."""
    return products.similar_products(ShopExports(spark, source_dir).orders)


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product sets passing the minimum support."""
    return products.frequent_itemsets(ShopExports(spark, source_dir).orders)


def association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Association rules from the frequent product sets."""
    return products.association_rules(ShopExports(spark, source_dir).orders)


def purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sub-categories that many buyers follow from order to order."""
    exports = ShopExports(spark, source_dir)
    return sequences.purchase_sequences(
        silver.line_items(exports.orders.where(marts.is_success())),
        silver.clean_products(exports.products))


def distinct_buyers_any_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated buyers per category over several ranges of dates, from stored daily sketches."""
    exports = ShopExports(spark, source_dir)
    sketches = buyer_counts.add_buyers(
        silver.line_items(exports.orders.where(marts.is_success())),
        silver.clean_products(exports.products), scratch_path(spark, "buyer-sketches"))
    return buyer_counts.buyers_in_ranges(sketches, BUYER_RANGES)


# Quality reports ----------------------------------------------------------------------------

def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts of every raw column."""
    exports = ShopExports(spark, source_dir)
    return checks.null_profile(exports.customers, exports.products, exports.orders)


def required_field_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing required product and order-line fields."""
    exports = ShopExports(spark, source_dir)
    return checks.required_field_nulls(silver.clean_products(exports.products),
                                       silver.line_items(exports.orders))


def duplicate_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails held by more than one account."""
    return checks.duplicate_emails(ShopExports(spark, source_dir).customers)


def duplicate_product_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product ids listed more than once."""
    return checks.duplicate_product_ids(
        silver.clean_products(ShopExports(spark, source_dir).products))


def email_case_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails not written in lower case."""
    return checks.email_case_check(ShopExports(spark, source_dir).customers)


def negative_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with negative quantity or price."""
    return checks.negative_values(silver.line_items(ShopExports(spark, source_dir).orders))


def label_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values of the label columns."""
    exports = ShopExports(spark, source_dir)
    return checks.label_domains(exports.customers, silver.clean_products(exports.products),
                                silver.line_items(exports.orders))


def label_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products under suspected synonym sub-categories, before and after the recode."""
    exports = ShopExports(spark, source_dir)
    return checks.label_drilldown(exports.products, silver.clean_products(exports.products))


def quality_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing-row counts of every data-quality check."""
    exports = ShopExports(spark, source_dir)
    return checks.quality_summary(exports.customers, exports.products, exports.orders,
                                  silver.clean_products(exports.products),
                                  silver.line_items(exports.orders))


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the order rows whose basket yields no line to a quarantine table."""
    rows = silver.orders_without_lines(ShopExports(spark, source_dir).orders)
    path = f"{_job_root(spark, 'orders_without_lines')}/quarantine/orders_without_lines"
    return save_layer(rows, path, merge=False)


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines naming an unknown customer or product."""
    exports = ShopExports(spark, source_dir)
    return checks.orphan_order_lines(silver.line_items(exports.orders), exports.customers,
                                     exports.products)


def validated_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split order lines into valid lines and a quarantine table of failing lines.

    All lines are written once, in one folder per outcome; the quarantine is copied from its folder.
    """
    exports = ShopExports(spark, source_dir)
    root = _job_root(spark, "validated_order_lines")
    checked = checks.checked_lines(silver.order_lines(exports.orders), exports.customers,
                                   exports.products)
    path = f"{root}/silver/checked_order_lines"
    write_table(checked, path, merge=False, partition_by=["outcome"])
    stored = read_table(spark, path).select(*checked.columns)
    save_layer(checks.quarantined_lines(stored), f"{root}/quarantine/order_lines", merge=False)
    return checks.valid_lines(stored)


# Learned reports ----------------------------------------------------------------------------

def payment_failure_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure probability of every order from mid-2021, learned from earlier orders."""
    exports = ShopExports(spark, source_dir)
    return models.payment_failure_model(exports.orders, _clean_customers(exports))


def repeat_purchase_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each buyer is to buy again within 90 days."""
    return retention.repeat_purchase_model(ShopExports(spark, source_dir).orders, CAMPAIGN_AS_OF)


def customer_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behavioural segments of buyers."""
    exports = ShopExports(spark, source_dir)
    features = models.buyer_features(exports.orders, _category_lines(exports), ACTIVITY_AS_OF)
    return models.customer_kmeans_segments(features)


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten recommended products per buyer."""
    exports = ShopExports(spark, source_dir)
    return models.product_recommendations(
        products.catalogue_lines(exports.orders, exports.products))


def weekly_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units per product for the next four weeks."""
    exports = ShopExports(spark, source_dir)
    return models.weekly_demand_forecast(
        products.catalogue_lines(exports.orders, exports.products))


# Reports on rows the marts drop ----------------------------------------------------------------

def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue listings without a successful sale."""
    exports = ShopExports(spark, source_dir)
    return products.unsold_products(silver.clean_products(exports.products),
                                    silver.line_items(exports.orders))


def customers_without_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who never completed a purchase."""
    exports = ShopExports(spark, source_dir)
    return customers.customers_without_orders(_clean_customers(exports), exports.orders)


# Visits and shared copies ----------------------------------------------------------------------

def visits_with_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits to the app and what was ordered in them."""
    exports = ShopExports(spark, source_dir)
    return visits.visits_with_orders(exports.views, exports.orders)


def pseudonymised_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write copies of the customer and order exports for outside analysts, with the secret that
    ``spark.emporium.pseudonym.secret`` holds."""
    return sharing.share_exports(ShopExports(spark, source_dir),
                                 _job_root(spark, "pseudonymised_exports"),
                                 spark.conf.get("spark.emporium.pseudonym.secret", ""))
