"""Data-quality checks that return DataFrames instead of printing.

Each check is one scan: NULL counts of many columns come from a single aggregate, and value
domains of many columns from a single unpivot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table_name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """``(table_name, column_name, null_count)`` for each column, from one aggregate.

    ``count_if`` gives 0 on an empty table, where a sum would give NULL.
    """
    cols = list(columns or df.columns)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot([], cols, "column_name", "null_count")
    return long.select(F.lit(table_name).alias("table_name"), "column_name",
                       F.col("null_count").cast("bigint"))


def duplicate_keys(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Keys held by more than one row, with their row count (NULL keys form one group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def shared_values(df: DataFrame, value: str, owner: str, name: str = "count") -> DataFrame:
    """Values held by more than one distinct owner, with the owner count."""
    pairs = df.select(value, owner).distinct()
    return pairs.groupBy(value).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def not_lower_case(df: DataFrame, column: str) -> DataFrame:
    """Rows whose value differs from its lower-case form; NULLs are not reported."""
    return df.where(F.col(column) != F.lower(column))


def value_domains(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Distinct values (as text, NULL included) of the columns, from one unpivot."""
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot([], list(columns), "column_name", "value").distinct()
    return long.select(F.lit(table_name).alias("table_name"), "column_name", "value")
