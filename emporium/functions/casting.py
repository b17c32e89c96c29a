"""Casting by a declared type map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A decimal number, optionally with an exponent.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def cast_value(column: str | Column, data_type: str, strict: bool = False) -> Column:
    """Cast one column. Lenient casts turn text that is not a valid value into NULL; strict
    casts follow the session's ANSI setting and fail on such text."""
    col = F.col(column) if isinstance(column, str) else column
    if strict:
        return col.cast(data_type)
    value = col.try_cast(data_type)
    return F.when(col.cast("string").rlike(NUMBER), value) if data_type == "double" else value


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """Cast the listed columns in place, keeping column order; other columns pass through."""
    return df.withColumns({c: cast_value(c, t, strict) for c, t in types.items()})


def to_number(column: str | Column) -> Column:
    """Amount text as a double; text that is not a plain number gives NULL, as do the forms
    that Spark's cast also takes, such as ``5d`` and ``NaN``."""
    return cast_value(column, "double")
