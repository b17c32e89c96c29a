"""Consecutive row numbers without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. Here rows are
range-partitioned on the ordering (or left where they are), numbered inside each partition from
``monotonically_increasing_id`` (partition id in the upper bits, position in the lower 33 bits),
and shifted by the row counts of all earlier partitions. The count table holds one row per
partition, so broadcasting it is bounded by the partition count, not by the data.

Numbering reads its input twice (counts, then numbers). Range partitioning samples its
boundaries each time it runs, so the range-sorted rows are first written with a reliable
``checkpoint()`` (to the shared ``spark.checkpoint.dir``); both reads then see the same files,
and a lost executor recomputes nothing upstream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporium.session import materialize

_POSITION_BITS = 33
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _number_partitions(df: DataFrame, name: str, start: int) -> DataFrame:
    """Number rows in their current partition order, across partitions in partition order."""
    mono = F.monotonically_increasing_id()
    tagged = df.withColumn("_emp_ix_mono", mono).withColumns({
        "_emp_ix_part": F.shiftright(F.col("_emp_ix_mono"), _POSITION_BITS),
        "_emp_ix_pos": F.col("_emp_ix_mono").bitwiseAND(F.lit(_POSITION_MASK)),
    })
    counts = tagged.groupBy("_emp_ix_part").agg(F.count(F.lit(1)).alias("_emp_ix_n"))
    offsets = counts.select(
        "_emp_ix_part",
        (F.sum("_emp_ix_n").over(Window.orderBy("_emp_ix_part").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_emp_ix_offset"),
    ).fillna({"_emp_ix_offset": 0})
    return (tagged.join(F.broadcast(offsets), "_emp_ix_part")
            .withColumn(name, F.col("_emp_ix_offset") + F.col("_emp_ix_pos") + F.lit(start))
            .drop("_emp_ix_mono", "_emp_ix_part", "_emp_ix_pos", "_emp_ix_offset"))


def with_row_index(df: DataFrame, name: str = "row_index", start: int = 0) -> DataFrame:
    """Number rows ``start, start+1, ...`` in their current partition order.

    The numbering is repeatable as long as the input's partitioning is (a file scan is), and
    the input is evaluated twice (counts, then numbers), so non-deterministic inputs should be
    persisted first.
    """
    return _number_partitions(df, name, start)


def range_partitions(df: DataFrame) -> int:
    """Partitions for range-partitioning ``df``: the session's shuffle setting. Asking the plan
    for its own count would run all the shuffles below it."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_consecutive_index(df: DataFrame, order: Sequence[Column], name: str = "row_index",
                           start: int = 1, partitions: int | None = None,
                           keep: Sequence[str] | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in the given total order, without gaps.

    Rows tied on the whole order get consecutive numbers in an unspecified order. The result
    does not depend on how the input is split, only on the order. ``keep`` names the columns to
    return, so that those needed for the order alone are not written.
    """
    n = partitions or range_partitions(df)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    return _number_partitions(materialize(ranged.select(*keep or ranged.columns)), name, start)
