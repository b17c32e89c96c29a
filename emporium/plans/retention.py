"""How likely each buyer is to buy again soon, learned from earlier dates."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.timeparts import parse_instant
from emporium.plans.orders import successful_orders

DAY = 86_400
WINDOWS = [30, 90, 180, 365]
FEATURES = ["orders", "idle", "tenure", "pace", "spend", *(f"last_{days}" for days in WINDOWS)]


def buyer_states(raw_orders: DataFrame, moments: list[int], horizon_days: int) -> DataFrame:
    """What was known of each buyer at each moment (in seconds), and whether an order followed within
    the horizon. Features only use orders created before the moment."""
    orders = successful_orders(raw_orders).select(
        "customer_id", "amount", F.unix_micros("created_ts").alias("_at") / 1_000_000)
    orders = orders.toDF("customer_id", "amount", "at").withColumn(
        "moment", F.explode(F.array(*map(F.lit, moments))))
    age = (F.col("moment") - F.col("at")) / DAY
    known = F.col("at") < F.col("moment")
    states = orders.groupBy("customer_id", "moment").agg(
        F.count(F.when(known, 1)).alias("n"), F.min(F.when(known, age)).alias("idle_days"),
        F.max(F.when(known, age)).alias("days"), F.sum(F.when(known, F.col("amount"))).alias("paid"),
        *(F.log1p(F.count(F.when(known & (age <= days), 1))).alias(f"last_{days}")
          for days in WINDOWS),
        F.max((~known & (age > -horizon_days)).cast("double")).alias("label")).where("n > 0")
    # How long the buyer has been idle against the usual time between orders.
    pace = F.col("idle_days") / (F.col("days") / F.col("n") + 1)
    return states.withColumns({
        "orders": F.log1p("n"), "idle": F.log1p("idle_days"), "tenure": F.log1p("days"),
        "pace": F.log1p(pace), "spend": F.log1p(F.greatest(F.coalesce("paid", F.lit(0.0)),
                                                           F.lit(0.0)))})


def repeat_purchase_model(raw_orders: DataFrame, as_of: str, horizon_days: int = 90,
                          lessons: int = 6) -> DataFrame:
    """``customer_id`` and ``repurchase_probability`` of everyone with a successful order before
    ``as_of`` (an instant).

    The model learns from the same buyers at ``lessons`` earlier dates, one horizon apart, by whether
    they bought within the horizon after each. No order from ``as_of`` on is used. Without earlier
    orders to learn from, everyone gets 0.5.
    """
    spark = raw_orders.sparkSession
    now = spark.range(1).select(F.unix_seconds(parse_instant(F.lit(as_of)))).first()[0]
    known = raw_orders.where(parse_instant("created_at") < parse_instant(F.lit(as_of)))
    earlier = [now - horizon_days * DAY * step for step in range(1, lessons + 1)]
    states = buyer_states(known, [now, *earlier], horizon_days).cache()
    try:
        examples = states.where(F.col("moment") < now)
        buyers = states.where(F.col("moment") == now)
        if examples.isEmpty():
            return buyers.select("customer_id", F.lit(0.5).alias("repurchase_probability"))
        model = Pipeline(stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True),
            LogisticRegression(regParam=1e-3)]).fit(examples)
    finally:
        states.unpersist()
    return model.transform(buyers).select("customer_id", vector_to_array("probability")[1].alias(
        "repurchase_probability"))
