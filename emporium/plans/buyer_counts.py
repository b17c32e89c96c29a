"""How many different customers bought in each category over any range of dates.

Distinct counts of single days can't be added up, as a customer may buy on several. Each day and
category therefore keeps a sketch of its buyers, of 16 KiB at most. Sketches of several days merge
into that of all their buyers, so a range is answered without reading any order.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.timeparts import utc_date
from emporium.plans.products import category_lines
from emporium.sources.tables import existing_schema, read_table, write_table

# 2^14 registers: a relative error near 1%.
SKETCH_SIZE = 14


def add_buyers(lines: DataFrame, products: DataFrame, path: str) -> DataFrame:
    """Add the buyers of ``lines`` (successful order lines) to the sketches at ``path``; returns all.

    Earlier orders are not read again. Lines that were added before change nothing.
    """
    spark, day = lines.sparkSession, utc_date("created_at").alias("order_date")
    sketches = category_lines(lines, products).groupBy(day, "category").agg(
        F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("buyers"))
    if existing_schema(spark, path):
        sketches = read_table(spark, path).unionByName(sketches).groupBy(
            "order_date", "category").agg(F.hll_union_agg("buyers").alias("buyers"))
    write_table(sketches, path, merge=False)
    return read_table(spark, path)


def buyers_in_ranges(sketches: DataFrame, ranges: Iterable[tuple[str, str]]) -> DataFrame:
    """Estimated buyers per range of dates (both ends included) and category with sales in it."""
    spans = F.array(*[F.struct(F.lit(first).cast("date").alias("from_date"),
                               F.lit(last).cast("date").alias("to_date"))
                      for first, last in dict.fromkeys(ranges)])
    days = sketches.select("category", "buyers", F.inline(F.filter(
        spans, lambda span: F.col("order_date").between(span["from_date"], span["to_date"]))))
    return days.groupBy("from_date", "to_date", "category").agg(
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers_estimate"))
