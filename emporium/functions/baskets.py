"""Parsing the basket text of an order.

Baskets are JSON-like lists of ``{'product_id': n, 'quantity': n, 'item_price': n}`` with
single-quoted names. Spark's JSON reader accepts the single quotes, reads a bare object as a
one-element list, gives NULL for a field that is missing, quoted or fractional, ignores extra
fields, and gives NULL for the whole basket when the text is unparseable, truncated or holds a
non-JSON token such as ``None``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BASKET_SCHEMA = "array<struct<product_id:bigint,quantity:bigint,item_price:bigint>>"

JSON_OPTIONS = {"allowSingleQuotes": "true", "mode": "PERMISSIVE"}


def parse_basket(column: str | Column) -> Column:
    """The basket as ``array<struct<product_id, quantity, item_price>>`` of longs."""
    col = F.col(column) if isinstance(column, str) else column
    return F.from_json(col, BASKET_SCHEMA, JSON_OPTIONS)


def basket_problem(text: str | Column, parsed: str | Column) -> Column:
    """Why a basket yields no line: 'missing', 'empty', 'invalid', or NULL when it has lines."""
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.col(parsed) if isinstance(parsed, str) else parsed
    return (F.when(text.isNull(), F.lit("missing"))
            .when(parsed.isNull(), F.lit("invalid"))
            .when(F.size(parsed) == 0, F.lit("empty")))
