"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

EXPORTS = ["shop_customers", "shop_products", "shop_orders", "shop_views"]


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with a view per export table of ``folder``."""
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in EXPORTS:
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return float(f"{float(value):.{digits}g}") if abs(value) > 2**53 else value
    return value


def normalised(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def differences(spark_rows, duck_rows, digits: int = 10, show: int = 5) -> str:
    """Empty string when the two row multisets agree, else a short description."""
    left, right = normalised(spark_rows, digits), normalised(duck_rows, digits)
    if left == right:
        return ""
    only_left = list((left - right).elements())[:show]
    only_right = list((right - left).elements())[:show]
    return (f"spark {sum(left.values())} rows, reference {sum(right.values())} rows\n"
            f"only in spark: {only_left}\nonly in reference: {only_right}")
