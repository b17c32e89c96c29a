"""Stable shards by weighted rendezvous hashing.

Every shard draws a score for every key from a hash of both, scaled by the shard's weight; the
lowest score wins. A row's shard depends on its key and the shard list alone, and adding a shard
moves rows only into the new one, a share in proportion to its weight. Scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.storage import stored


def _score(key: Column, shard: int, weight: float) -> Column:
    """Exponentially distributed with the weight as its rate, from 53 hash bits in (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(float(weight))


def assign_shards(rows: DataFrame, key: str, weights: Mapping[int, float],
                  into: str = "shard") -> DataFrame:
    """Add ``into``, the shard of each row, replacing a column of that name.

    ``weights`` maps shard numbers to positive weights. Equal keys share a shard, and rows
    without a key share one too.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every shard needs a positive weight, and there must be one at least")
    scores = [F.struct(_score(F.col(key), shard, weight), F.lit(shard).alias("shard"))
              for shard, weight in weights.items()]
    return rows.withColumn(into, F.array_min(F.array(*scores))["shard"])


def number_slots(rows: DataFrame, shard: str, order: str, into: str = "slot") -> DataFrame:
    """Add ``into``: 0, 1, 2, ... within each shard, without gaps.

    A shard is too large for one task, so each writing task's rows of a shard are numbered
    apart and shifted by the count of those before. No key can overfill a task: the split
    follows how the rows were written, not their values. ``rows`` are written once; pass only
    the columns needed.
    """
    written = stored(rows.withColumn("_part", F.spark_partition_id()), "shard-slots")
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = written.groupBy(shard, "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col(shard).alias("_shard"), F.col("_part").alias("_from"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(shard, "_part").orderBy(order)) - 1
    return written.withColumn("_within", within).join(
        starts, F.col(shard).eqNullSafe(F.col("_shard")) & (F.col("_part") == F.col("_from"))
    ).withColumn(into, F.col("_start") + F.col("_within")).drop(
        "_part", "_shard", "_from", "_start", "_within")
