"""Learned reports checked by held-out accuracy or brute force, and plan shapes that matter
at scale (pushed filters, no Python row UDFs, partial group limits)."""

from __future__ import annotations

import numpy as np
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from emporium import jobs
from emporium.functions.timeparts import parse_instant
from emporium.plans import models, orders, products, silver
from emporium.plans.marts import is_success
from emporium.sources.exports import ShopExports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_failure_model_beats_chance_on_later_orders(spark, medium_dir):
    scored = jobs.payment_failure_model(spark, medium_dir)
    labels = orders.distinct_orders(ShopExports(spark, medium_dir).orders).select(
        "booking_id", parse_instant("created_at").alias("created_at"),
        F.when(F.col("payment_status") == "Failed", 1.0).when(
            F.col("payment_status") == "Success", 0.0).alias("label"))
    joined = scored.join(labels, ["booking_id", "created_at"]).where("label IS NOT NULL")
    auc = BinaryClassificationEvaluator(rawPredictionCol="failure_probability",
                                        labelCol="label").evaluate(joined)
    assert auc >= 0.6
    assert scored.where("failure_probability < 0 OR failure_probability > 1").count() == 0
    early = scored.where(F.col("created_at") < parse_instant(F.lit(models.TRAIN_BEFORE)))
    assert early.count() == 0


def test_segments_and_recommendations_cover_buyers(spark, small_dir):
    segments = jobs.customer_kmeans_segments(spark, small_dir)
    buyers = orders.successful_orders(ShopExports(spark, small_dir).orders).select(
        "customer_id").distinct().count()
    assert segments.count() == buyers
    assert segments.select("segment").distinct().count() <= 5
    recs = jobs.product_recommendations(spark, small_dir)
    per_buyer = recs.groupBy("customer_id").agg(F.count_distinct("product_id").alias("n"),
                                                F.max("position").alias("last"))
    assert per_buyer.where("n > 10 OR last > 10").count() == 0


def test_recommendations_are_new_to_the_buyer_and_beat_chance(spark, medium_dir):
    lines = silver.line_items(ShopExports(spark, medium_dir).orders).where(is_success())
    split = parse_instant(F.lit("2022-04-01T00:00:00Z"))
    early, late = (lines.where(when).select("customer_id", "product_id").distinct().cache()
                   for when in (F.col("created_at") < split, F.col("created_at") >= split))
    recs = models.product_recommendations(lines.where(F.col("created_at") < split)).cache()
    pair = ["customer_id", "product_id"]
    assert recs.join(early, pair).count() == 0
    catalogue = early.select("product_id").dropna().distinct().count()
    # A buyer of nearly everything has fewer than ten products left.
    for buyer in early.dropna().groupBy("customer_id").count().join(recs.groupBy(
            "customer_id").agg(F.count(F.lit(1)).alias("given")), "customer_id", "left").collect():
        assert buyer["given"] == min(10, catalogue - buyer["count"]), buyer
    new = late.join(early, pair, "left_anti").join(early.select("customer_id").distinct(),
                                                   "customer_id").count()
    chance = 10 / catalogue * new
    assert recs.join(late, pair).count() > chance


def test_forecast_is_a_weighted_line_over_the_whole_history(spark, small_dir):
    exports = ShopExports(spark, small_dir)
    lines = products.catalogue_lines(exports.orders, exports.products)
    week = F.floor((F.unix_date(F.to_date("created_at")) - 4) / 7).cast("long")
    weekly = {(r.product_id, r.w): r.u for r in lines.groupBy("product_id", week.alias("w")).agg(
        F.sum(F.coalesce("quantity", F.lit(0))).alias("u")).collect()}
    first, last = min(w for _, w in weekly), max(w for _, w in weekly)
    x = np.arange(first - last, 1, dtype=float)
    got = {}
    for row in models.weekly_demand_forecast(lines, half_life_weeks=8, horizon=2).collect():
        got.setdefault(row.product_id, []).append(row.forecast_units)
    assert got.keys() == {product for product, _ in weekly}
    for product in sorted(got)[:40]:
        y = np.array([weekly.get((product, last + int(at)), 0.0) for at in x], dtype=float)
        slope, level = np.polyfit(x, y, 1, w=np.sqrt(0.5 ** (-x / 8)))
        assert np.allclose(sorted(got[product]), sorted(
            max(0.0, level + slope * ahead) for ahead in (1, 2)), atol=1e-6)


def test_status_filter_reaches_the_scan(spark, small_dir):
    for job in (jobs.promo_code_usage, jobs.product_sales_line_value):
        plan = _plan(job(spark, small_dir))
        assert "EqualTo(payment_status,Success)" in plan and "EvalPython" not in plan



def test_per_group_top_k_limits_before_the_shuffle(spark, small_dir):
    from emporium.operators.ranking import top_k_per_group

    df = spark.range(0, 1000).select((F.col("id") % 3).alias("g"), "id")
    top = top_k_per_group(df, ["g"], 5, [F.desc("id")])
    top.collect()
    assert "WindowGroupLimit" in _plan(top)
