"""Learned reports: payment-failure scoring, buyer segments, recommendations and demand
forecasts. Features are built with DataFrame aggregates; fitting uses Spark MLlib, whose
estimators aggregate gradients and statistics across partitions."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (Interaction, OneHotEncoder, StandardScaler, StringIndexer,
                                VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.functions.baskets import parse_basket
from emporium.functions.casting import to_number
from emporium.functions.timeparts import MICROS_PER_DAY, parse_instant, utc_date, whole_years
from emporium.plans.marts import is_success
from emporium.plans.orders import distinct_orders, is_failed
from emporium.session import materialize

TRAIN_BEFORE = "2021-07-01T00:00:00Z"


def _order_features(raw_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per distinct order with features known when it was placed."""
    basket = parse_basket("product_metadata")
    orders = distinct_orders(raw_orders).withColumns({
        "created_ts": parse_instant("created_at"),
        "_basket": basket,
    })
    value = F.aggregate("_basket", F.lit(0.0), lambda acc, x: acc + F.coalesce(
        x.quantity.cast("double") * x.item_price.cast("double"), F.lit(0.0)))
    features = orders.withColumns({
        "label": F.when(is_failed(), 1.0).when(is_success(), 0.0),
        "f_lines": F.coalesce(F.size("_basket").cast("double"), F.lit(-1.0)),
        "f_value": F.log1p(F.greatest(F.lit(0.0), F.coalesce(value, F.lit(0.0)))),
        "f_total": F.log1p(F.greatest(F.lit(0.0), F.coalesce(to_number("total_amount"),
                                                              F.lit(0.0)))),
        "f_fee": F.coalesce(to_number("shipment_fee"), F.lit(0.0)) / 10000.0,
        "f_promo": F.log1p(F.greatest(F.lit(0.0), F.coalesce(to_number("promo_amount"),
                                                              F.lit(0.0)))),
        "f_has_promo": F.col("promo_code").isNotNull().cast("double"),
        "f_hour": F.floor(F.pmod(F.unix_micros("created_ts"), F.lit(MICROS_PER_DAY))
                          / F.lit(3_600_000_000)).cast("double"),
        "method": F.coalesce("payment_method", F.lit("unknown")),
        "customer_id": F.col("customer_id").try_cast("int"),
    })
    people = customers.select("customer_id", F.coalesce("device_type", F.lit("unknown")).alias(
        "device"), "birthdate")
    joined = features.join(people, "customer_id", "left")
    return joined.withColumns({
        "device": F.coalesce("device", F.lit("unknown")),
        "f_age": F.coalesce(whole_years("birthdate", utc_date("created_ts")).cast("double"),
                            F.lit(-1.0)),
    })


def payment_failure_model(raw_orders: DataFrame, customers: DataFrame,
                          train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Train a logistic regression on labelled orders before ``train_before`` and score every
    order from that instant on with its failure probability.

    Besides the order's own amounts, time and basket size, the payment method enters alone
    and crossed with basket value and promo use. Each optimiser step is one distributed pass
    over the training rows.
    """
    # Fitting passes over the rows several times (indexers, scaler, optimiser); the features
    # are computed once and read back from the checkpoint.
    data = materialize(_order_features(raw_orders, customers))
    cutoff = parse_instant(F.lit(train_before))
    train = data.where((F.col("created_ts") < cutoff) & F.col("label").isNotNull())
    score = data.where(F.col("created_ts") >= cutoff)
    numeric = ["f_lines", "f_value", "f_total", "f_fee", "f_promo", "f_has_promo", "f_hour",
               "f_age"]
    stages = [
        StringIndexer(inputCols=["method", "device"], outputCols=["method_ix", "device_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["method_ix", "device_ix"],
                      outputCols=["method_vec", "device_vec"], handleInvalid="keep"),
        Interaction(inputCols=["method_vec", "f_value"], outputCol="method_value"),
        Interaction(inputCols=["method_vec", "f_has_promo"], outputCol="method_promo"),
        VectorAssembler(inputCols=numeric + ["method_vec", "device_vec", "method_value",
                                             "method_promo"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(score)
    return scored.select("booking_id", F.col("created_ts").alias("created_at"),
                         vector_to_array("probability")[1].alias("failure_probability"))


def buyer_features(raw_orders: DataFrame, category_lines: DataFrame,
                   as_of: dt.date | str) -> DataFrame:
    """Per buyer: spend, orders, recency, mean basket size and category shares of units."""
    orders = distinct_orders(raw_orders.where(is_success())).withColumns({
        "created_ts": parse_instant("created_at"),
        "_lines": F.size(parse_basket("product_metadata")),
        "_amount": to_number("total_amount"),
    })
    per_buyer = orders.groupBy("customer_id").agg(
        F.log1p(F.sum(F.coalesce("_amount", F.lit(0.0)))).alias("spend"),
        F.count(F.lit(1)).cast("double").alias("frequency"),
        F.datediff(F.lit(str(as_of)).cast("date"), utc_date(F.max("created_ts"))).cast(
            "double").alias("recency"),
        F.avg(F.greatest("_lines", F.lit(0))).alias("basket_size"))
    units = category_lines.groupBy("customer_id", F.coalesce("category", F.lit("none")).alias(
        "category")).agg(F.sum(F.coalesce("quantity", F.lit(0))).alias("_units"))
    # try_divide: a buyer whose units sum to zero (returns cancelling purchases) gets NULL
    # shares, filled with 0 below, instead of failing the job under ANSI mode.
    shares = units.withColumn("_share", F.try_divide(F.col("_units"), F.sum("_units").over(
        Window.partitionBy("customer_id"))))
    # Category names become columns; their number is bounded by the catalogue's categories.
    wide = shares.groupBy("customer_id").pivot("category").agg(F.first("_share")).fillna(0.0)
    return per_buyer.withColumn("customer_id", F.col("customer_id").try_cast("int")).join(
        wide, "customer_id", "left").fillna(0.0)


def customer_kmeans_segments(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means segments of buyers over standardised behaviour features."""
    features = materialize(features)
    inputs = [c for c in features.columns if c != "customer_id"]
    stages = [VectorAssembler(inputCols=inputs, outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True),
              KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")]
    model = Pipeline(stages=stages).fit(features)
    clustered = model.transform(features)
    return clustered.select("customer_id", F.col("segment").cast("int"), "spend", "frequency",
                            "recency", "basket_size")


def product_recommendations(lines: DataFrame, k: int = 10, rank: int = 16,
                            seed: int = 7) -> DataFrame:
    """``k`` products per buyer that it has not bought, from implicit feedback (units bought), by
    alternating least squares; position 1 is the highest predicted preference.

    Buyers are scored in groups by how many products they have bought, each with as many
    candidates as leave ``k`` after those are taken out."""
    feedback = lines.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                           ).groupBy("customer_id", "product_id").agg(
        F.sum(F.greatest(F.coalesce("quantity", F.lit(1)), F.lit(1))).cast("float").alias(
            "units"))
    als = ALS(userCol="customer_id", itemCol="product_id", ratingCol="units", implicitPrefs=True,
              rank=rank, maxIter=10, regParam=0.05, alpha=10.0, seed=seed,
              coldStartStrategy="drop")
    model = als.fit(feedback)
    bought = materialize(feedback.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    most, low, parts = bought.agg(F.max("n")).first()[0] or 0, 0, []
    while low < most or not parts:
        high = max(16, 8 * low)
        buyers = bought.where((F.col("n") > low) & (F.col("n") <= high)).select("customer_id")
        parts.append(model.recommendForUserSubset(buyers, k + min(high, most)))
        low = high
    candidates = reduce(DataFrame.unionByName, parts).select(
        "customer_id", F.inline("recommendations"))
    new = candidates.join(feedback, ["customer_id", "product_id"], "left_anti")
    best = Window.partitionBy("customer_id").orderBy(F.desc("rating"), "product_id")
    return new.withColumn("position", F.row_number().over(best)).where(
        F.col("position") <= k).select("customer_id", "position", "product_id",
                                       F.col("rating").cast("double").alias("score"))


WEEK_MICROS = 7 * MICROS_PER_DAY
# 1970-01-05 was a Monday; weeks start on Mondays.
_MONDAY_OFFSET_DAYS = 4


def weekly_demand_forecast(lines: DataFrame, half_life_weeks: float = 13.0,
                           horizon: int = 4) -> DataFrame:
    """Units of every product ever sold for the ``horizon`` weeks after the last week with sales.

    A least-squares line is fitted to each product's whole weekly history, weeks without sales
    counting as 0; a week's weight halves every ``half_life_weeks``, so recent weeks lead. The
    sums the fit needs come from one aggregate over the sale weeks only; the zero weeks enter
    through sums over the calendar, so no product's series is ever densified or gathered.
    """
    week = F.floor((F.unix_date(utc_date("created_at")) - F.lit(_MONDAY_OFFSET_DAYS)) / 7)
    weekly = lines.where(F.col("product_id").isNotNull()).groupBy(
        "product_id", week.cast("long").alias("week")).agg(
        F.sum(F.coalesce("quantity", F.lit(0))).cast("double").alias("units"))
    first_week, last_week = weekly.agg(F.min("week"), F.max("week")).first()
    if last_week is None:
        return weekly.sparkSession.createDataFrame(
            [], "product_id int, week_start date, forecast_units double")
    decay = 0.5 ** (1 / half_life_weeks)
    weights = [(age, decay ** age) for age in range(last_week - first_week + 1)]
    w, wa, waa = (sum(weight * age ** k for age, weight in weights) for k in (0, 1, 2))
    spread = w * waa - wa * wa
    # A line without a valid time belongs to no week but its product still gets a forecast.
    age = F.coalesce(F.lit(last_week) - F.col("week"), F.lit(len(weights)))
    weight = F.pow(F.lit(decay), age)
    fit = weekly.groupBy("product_id").agg(
        F.sum(weight * F.col("units")).alias("wy"),
        F.sum(weight * age * F.col("units")).alias("way"))
    slope = (F.lit(w) * F.col("way") - F.lit(wa) * F.col("wy")) / F.lit(
        spread) if spread > 0 else F.lit(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "level", (F.col("wy") - F.col("slope") * F.lit(wa)) / F.lit(w))
    ahead = fit.withColumn("h", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    return ahead.select(
        "product_id",
        F.date_from_unix_date(((F.lit(last_week) + F.col("h")) * 7 + _MONDAY_OFFSET_DAYS).cast(
            "int")).alias("week_start"),
        F.greatest(F.lit(0.0), F.col("level") - F.col("slope") * F.col("h")).alias(
            "forecast_units"))
