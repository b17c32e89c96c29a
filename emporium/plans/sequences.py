"""What buyers tend to buy next: sub-categories that many of them follow from order to order."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.plans.products import product_labels
from emporium.session import materialize


def purchase_sequences(lines: DataFrame, products: DataFrame, min_support: float = 0.05
                       ) -> DataFrame:
    """Sequences of two or more sub-categories that at least ``min_support`` of all buyers follow.

    ``lines`` are order lines of successful orders. A buyer follows a sequence whose elements lie in
    orders of theirs, each later than the one before, whatever they bought in between. ``confidence``
    is the share of those who followed all but the last element. A buyer's history of
    sub-categories is one row, so it must fit in a task's memory.
    """
    labels = product_labels(products, "sub_category").where("sub_category is not null")
    orders = lines.join(labels, "product_id").groupBy("customer_id", "created_at").agg(
        F.collect_set("sub_category").alias("bought"))
    histories = materialize(orders.groupBy("customer_id").agg(F.transform(
        F.array_sort(F.collect_list(F.struct("created_at", "bought"))),
        lambda order: order["bought"]).alias("sequence")).select("sequence"))
    # A hair below the support, so that rounding never asks for one buyer too many.
    found = PrefixSpan(minSupport=min_support * (1 - 1e-12), maxPatternLength=2**31 - 1
                       ).findFrequentSequentialPatterns(histories)
    single = materialize(found.where(F.forall("sequence", lambda element: F.size(element) == 1))
                         .select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("buyers")))
    before = single.select(F.col("sequence").alias("_start"), F.col("buyers").alias("_before"))
    longer = single.where(F.size("sequence") > 1)
    return longer.join(before, F.expr("slice(sequence, 1, size(sequence) - 1) = _start")).select(
        "sequence", "buyers", (F.col("buyers") / F.col("_before")).alias("confidence"))
