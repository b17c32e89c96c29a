"""Co-occurrence counts, frequent itemsets and association rules over baskets.

A basket is a set of distinct items. Pair counts come from a self-join of ``(basket, item)``
rows on the basket, keeping ``a < b`` so each unordered pair appears once per basket; when a
minimum count applies, items below it are removed first (a pair is never more frequent than its
items), which is exact. A very large basket makes its join key skewed; adaptive execution
splits that partition across tasks. Larger itemsets and rules use Spark's parallel FP-growth,
which never enumerates the subsets of a basket.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(basket_items: DataFrame, basket: list[str], item: str,
                min_count: int = 1) -> DataFrame:
    """``(item_a, item_b, baskets)`` for unordered pairs with ``item_a < item_b`` found
    together in at least ``min_count`` baskets. ``basket_items`` holds distinct
    ``(basket..., item)`` rows."""
    rows = basket_items.select(*basket, item)
    if min_count > 1:
        frequent = rows.groupBy(item).agg(F.count(F.lit(1)).alias("_n")).where(
            F.col("_n") >= min_count).select(item)
        rows = rows.join(frequent, item, "left_semi")
    left = rows.select(*basket, F.col(item).alias("item_a"))
    right = rows.select(*basket, F.col(item).alias("item_b"))
    pairs = left.join(right, basket).where(F.col("item_a") < F.col("item_b"))
    counted = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets"))
    return counted.where(F.col("baskets") >= min_count) if min_count > 1 else counted


def minimum_support(baskets: int, fraction: float, floor: int) -> int:
    """Smallest basket count a set needs: ``max(floor, ceil(fraction * baskets))``."""
    return max(floor, math.ceil(fraction * baskets))


def fp_growth(baskets: DataFrame, items: str, min_count: int, total: int,
              min_confidence: float = 0.0, partitions: int | None = None):
    """Fit FP-growth so that exactly the sets in at least ``min_count`` of ``total`` baskets
    are frequent; returns the fitted model."""
    # FP-growth keeps sets with freq >= ceil(minSupport * total); half a basket below the
    # target count keeps that ceiling exact despite floating-point rounding.
    support = (min_count - 0.5) / total if total else 1.0
    model = FPGrowth(itemsCol=items, minSupport=min(support, 1.0),
                     minConfidence=min_confidence)
    if partitions:
        model = model.setNumPartitions(partitions)
    return model.fit(baskets.select(items))


def frequent_itemsets(model) -> DataFrame:
    """``(items, freq)`` with items in ascending order."""
    return model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.col("freq").cast("bigint").alias("freq"))


def association_rules(model) -> DataFrame:
    """``(antecedent, consequent, confidence, lift, support)`` with a single consequent."""
    return model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"), "confidence", "lift", "support")
