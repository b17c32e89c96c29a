"""Every report with reference SQL returns the same rows as DuckDB running that SQL over the
same export files."""

from __future__ import annotations

import pytest

from emporium import jobs
from emporium.plans import (bronze, checks, customers, marts, orders, products, refresh, silver,
                            visits)
from tests.compare import differences, duck_connection

CASES = {
    "land_customers": (jobs.land_customers, bronze.LAND_CUSTOMERS_SQL),
    "land_products": (jobs.land_products, bronze.LAND_PRODUCTS_SQL),
    "land_orders": (jobs.land_orders, bronze.LAND_ORDERS_SQL),
    "full_refresh": (jobs.full_refresh, refresh.FULL_REFRESH_SQL),
    "clean_products": (jobs.clean_products, silver.CLEAN_PRODUCTS_SQL),
    "product_sales": (jobs.product_sales, marts.PRODUCT_SALES_SQL),
    "top_products": (jobs.top_products, marts.TOP_PRODUCTS_SQL),
    "daily_sales": (jobs.daily_sales, orders.DAILY_SALES_SQL),
    "payment_method_mix": (jobs.payment_method_mix, orders.PAYMENT_METHOD_MIX_SQL),
    "promo_code_usage": (jobs.promo_code_usage, orders.PROMO_CODE_USAGE_SQL),
    "payment_failure_trend": (jobs.payment_failure_trend, orders.PAYMENT_FAILURE_TREND_SQL),
    "shipping_window_stats": (jobs.shipping_window_stats, orders.SHIPPING_WINDOW_STATS_SQL),
    "delivery_grid_density": (jobs.delivery_grid_density, orders.DELIVERY_GRID_DENSITY_SQL),
    "multi_order_sessions": (jobs.multi_order_sessions, orders.MULTI_ORDER_SESSIONS_SQL),
    "duplicate_orders": (jobs.duplicate_orders, orders.DUPLICATE_ORDERS_SQL),
    "payment_retry_recovery": (jobs.payment_retry_recovery, orders.PAYMENT_RETRY_RECOVERY_SQL),
    "order_keys": (jobs.order_keys, orders.ORDER_KEYS_SQL),
    "order_total_mismatch": (jobs.order_total_mismatch, orders.ORDER_TOTAL_MISMATCH_SQL),
    "basket_size_histogram": (jobs.basket_size_histogram, orders.BASKET_SIZE_HISTOGRAM_SQL),
    "customer_rank_per_order": (jobs.customer_rank_per_order,
                                customers.CUSTOMER_RANK_PER_ORDER_SQL),
    "cohort_retention": (jobs.cohort_retention, customers.COHORT_RETENTION_SQL),
    "lapsed_customers": (jobs.lapsed_customers, customers.LAPSED_CUSTOMERS_SQL),
    "customer_rfm_segments": (jobs.customer_rfm_segments, customers.CUSTOMER_RFM_SEGMENTS_SQL),
    "customer_running_spend": (jobs.customer_running_spend,
                               customers.CUSTOMER_RUNNING_SPEND_SQL),
    "purchase_intervals": (jobs.purchase_intervals, customers.PURCHASE_INTERVALS_SQL),
    "new_vs_returning_revenue": (jobs.new_vs_returning_revenue,
                                 customers.NEW_VS_RETURNING_REVENUE_SQL),
    "customer_versions": (jobs.customer_versions, customers.CUSTOMER_VERSIONS_SQL),
    "customer_identity_clusters": (jobs.customer_identity_clusters,
                                   customers.CUSTOMER_IDENTITY_CLUSTERS_SQL),
    "product_sales_line_value": (jobs.product_sales_line_value,
                                 products.PRODUCT_SALES_LINE_VALUE_SQL),
    "category_sales": (jobs.category_sales, products.CATEGORY_SALES_SQL),
    "monthly_category_sales": (jobs.monthly_category_sales, products.MONTHLY_CATEGORY_SALES_SQL),
    "customer_favourite_category": (jobs.customer_favourite_category,
                                    products.CUSTOMER_FAVOURITE_CATEGORY_SQL),
    "top_products_per_category": (jobs.top_products_per_category,
                                  products.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "product_price_range": (jobs.product_price_range, products.PRODUCT_PRICE_RANGE_SQL),
    "product_pairs": (jobs.product_pairs, products.PRODUCT_PAIRS_SQL),
    "similar_products": (jobs.similar_products, products.SIMILAR_PRODUCTS_SQL),
    "unsold_products": (jobs.unsold_products, products.UNSOLD_PRODUCTS_SQL),
    "null_profile": (jobs.null_profile, checks.NULL_PROFILE_SQL),
    "required_field_nulls": (jobs.required_field_nulls, checks.REQUIRED_FIELD_NULLS_SQL),
    "duplicate_emails": (jobs.duplicate_emails, checks.DUPLICATE_EMAILS_SQL),
    "duplicate_product_ids": (jobs.duplicate_product_ids, checks.DUPLICATE_PRODUCT_IDS_SQL),
    "email_case_check": (jobs.email_case_check, checks.EMAIL_CASE_CHECK_SQL),
    "negative_values": (jobs.negative_values, checks.NEGATIVE_VALUES_SQL),
    "label_domains": (jobs.label_domains, checks.LABEL_DOMAINS_SQL),
    "label_drilldown": (jobs.label_drilldown, checks.LABEL_DRILLDOWN_SQL),
    "orders_without_lines": (jobs.orders_without_lines, checks.ORDERS_WITHOUT_LINES_SQL),
    "orphan_order_lines": (jobs.orphan_order_lines, checks.ORPHAN_ORDER_LINES_SQL),
    "visits_with_orders": (jobs.visits_with_orders, visits.VISITS_WITH_ORDERS_SQL),
    "quality_summary": (jobs.quality_summary, checks.QUALITY_SUMMARY_SQL),
}


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_reference_sql(spark, data_root, folder_name, name):
    folder = f"{data_root}/{folder_name}"
    job, sql = CASES[name]
    rows = job(spark, folder).collect()
    reference = duck_connection(folder).sql(sql).fetchall()
    assert not differences(rows, reference), differences(rows, reference)
