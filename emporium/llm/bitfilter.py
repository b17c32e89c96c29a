"""A size-bounded filter that keeps long texts out of a shuffle.

Joining a table of texts with a list of keys shuffles every text. Most rows can be settled
where they are: each listed key sets one bit of a fixed-size bitmap, and a row whose own bit
is not set is certainly not on the list. Only the others need the exact join.

The bitmap has at most ``WORDS`` rows of 64 bits however many keys there are, so broadcasting it
is bounded (16 MB of values). On a very long list more bits are set and more rows take the exact
join; the result stays the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20


def key_bits(keys: DataFrame, *key: Column) -> DataFrame:
    """The bitmap of the given keys: one row per 64-bit word with a bit set."""
    hashed = keys.select(F.xxhash64(*key).alias("h"))
    return hashed.groupBy(F.pmod("h", F.lit(WORDS)).alias("_bits_word")).agg(
        F.expr("bit_or(shiftleft(1L, int(shiftrightunsigned(h, 58))))").alias("_bits_set"))


def flag_possible(rows: DataFrame, bits: DataFrame, into: str, *key: Column) -> DataFrame:
    """Add ``into``: false where the row's key is certainly not among the bitmap's keys."""
    hashed = rows.withColumn("_bits_hash", F.xxhash64(*key))
    joined = hashed.join(F.broadcast(bits),
                         F.pmod("_bits_hash", F.lit(WORDS)) == F.col("_bits_word"), "left")
    hit = F.expr("coalesce(shiftrightunsigned(_bits_set, "
                 "int(shiftrightunsigned(_bits_hash, 58))) & 1L, 0L)") == 1
    return joined.withColumn(into, hit).drop("_bits_hash", "_bits_word", "_bits_set")


def without_keys(rows: DataFrame, key: str, listed: DataFrame) -> DataFrame:
    """``rows`` whose ``key`` is not in the one column of ``listed``; rows with a NULL key stay.

    ``rows`` is read twice and only rows that may be listed are shuffled.
    """
    keys = listed.toDF("_listed")
    flagged = flag_possible(rows, key_bits(keys, F.col("_listed")), "_possible", F.col(key))
    settled = flagged.where(~F.col("_possible"))
    open_rows = flagged.where("_possible").join(keys, F.col(key) == F.col("_listed"), "left_anti")
    return settled.unionByName(open_rows).drop("_possible")
