"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole row per key, any one of them; NULL keys form one group.

    Spark plans this as an aggregate with a map-side partial step, so a key held by many rows
    is reduced before the shuffle.
    """
    return df.dropDuplicates(list(keys))


def keep_latest_per_key(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """One whole row per key: the one with the greatest ``order`` value (a row with a NULL
    value only when the key has no other).

    ``max_by`` over a struct of the row is an aggregate with partial aggregation, so a hot
    key never gathers its rows in one task.
    """
    others = [c for c in df.columns if c not in keys]
    order_col = F.col(order) if isinstance(order, str) else order
    ranked_by = F.struct(order_col.isNotNull(), order_col)
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*others), ranked_by).alias("_emp_row"))
    return picked.select(*keys, *[F.col(f"_emp_row.{c}").alias(c) for c in others]).select(
        *df.columns)
