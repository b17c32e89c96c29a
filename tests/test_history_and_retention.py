"""Customer versions over several exports, and repeat purchases against what buyers did next."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from emporium import jobs
from emporium.plans.history import apply_customer_export
from emporium.plans.orders import successful_orders
from emporium.plans.retention import repeat_purchase_model
from emporium.sources.exports import ShopExports

DAYS = [dt.date(2022, month, 1) for month in range(1, 5)]


def test_versions_open_and_close_with_the_exports(spark, tmp_path):
    exports = [[(1, "a", None), (2, "b", "x"), (3, "c", None)],
               [(1, "a", None), (2, "b", None), (4, "d", "y")],
               [(1, "A", None), (2, "b", "x"), (3, "c", None)]]
    path = str(tmp_path / "history")
    for day, rows in zip(DAYS, exports):
        for _ in range(2):
            found = apply_customer_export(spark.createDataFrame(
                rows, "customer_id long, name string, city string"), path, day)
    first, second, third, _ = DAYS
    assert {tuple(row) for row in found.collect()} == {
        (1, "a", None, first, third), (1, "A", None, third, None), (2, "b", "x", first, second),
        (2, "b", None, second, third), (2, "b", "x", third, None), (3, "c", None, first, None),
        (4, "d", "y", second, None)}
    assert found.count() == 7


def test_likely_repeat_buyers_do_buy_again(spark, medium_dir):
    orders = ShopExports(spark, medium_dir).orders
    scored = jobs.repeat_purchase_model(spark, medium_dir)
    history = successful_orders(orders)
    start = dt.datetime(2022, 5, 1)
    later = history.where((F.col("created_ts") >= start) & (
        F.col("created_ts") < start + dt.timedelta(days=90))).select("customer_id").distinct()
    labelled = scored.join(later.withColumn("label", F.lit(1.0)), "customer_id", "left").fillna(
        0.0, ["label"])
    area = BinaryClassificationEvaluator(rawPredictionCol="repurchase_probability").evaluate(labelled)
    assert area >= 0.70
    assert scored.where("repurchase_probability between 0 and 1").count() == history.where(
        F.col("created_ts") < start).select("customer_id").distinct().count()


def test_no_later_order_changes_the_scores(spark, small_dir):
    orders = ShopExports(spark, small_dir).orders
    as_of = "2021-05-01T00:00:00Z"
    known = repeat_purchase_model(orders.where(F.col("created_at") < as_of), as_of)
    whole = repeat_purchase_model(orders, as_of)
    assert {row[0]: round(row[1], 6) for row in known.collect()} == {
        row[0]: round(row[1], 6) for row in whole.collect()}
    assert repeat_purchase_model(orders, "2010-01-01T00:00:00Z").count() == 0
