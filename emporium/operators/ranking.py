"""Global ranks and top-k lists that stay distributed.

An unpartitioned ranking window moves every row into one task. The ranks here are computed on
range-partitioned, sorted rows, with per-partition offsets taken from small tables holding one
row per partition, which are the only tables broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from emporium.operators.indexing import range_partitions
from emporium.session import materialize


def _ordered(column: str, descending: bool) -> Column:
    return F.desc_nulls_last(column) if descending else F.asc_nulls_last(column)


def _local_dense_rank(column: str):
    """Arrow dense rank of a sorted partition: only the value column is converted; every
    other column passes through untouched. The last value carries across batches.

    Everything the function needs is defined inside it, so it ships to the workers by value.
    """

    def as_numpy(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        nulls = values.is_null().to_numpy(zero_copy_only=False)
        if pa.types.is_floating(values.type) or pa.types.is_integer(values.type):
            data = values.fill_null(0).to_numpy(zero_copy_only=False)
        else:
            data = np.array(values.to_pylist(), dtype=object)
        return data, nulls

    def same_as_previous(data: np.ndarray, nulls: np.ndarray, carry) -> np.ndarray:
        # NULL equals NULL and NaN equals NaN, as in Spark's ordering; the first value is
        # compared with the previous batch's last one, or is new when there is none.
        prev = np.empty_like(data)
        prev_nulls = np.empty_like(nulls)
        prev[1:], prev_nulls[1:] = data[:-1], nulls[:-1]
        if carry is not None:
            prev[0], prev_nulls[0] = carry
        both = ~nulls & ~prev_nulls
        same = ((data == prev) & both) | (nulls & prev_nulls)
        if data.dtype.kind == "f":
            same |= np.isnan(data) & np.isnan(prev) & both
        if carry is None:
            same[0] = False
        return same

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry, last_rank = None, 0
        for batch in batches:
            if batch.num_rows == 0:
                local = np.zeros(0, dtype=np.int64)
            else:
                data, nulls = as_numpy(batch.column(batch.schema.get_field_index(column)))
                local = np.cumsum(~same_as_previous(data, nulls, carry)) + last_rank
                carry, last_rank = (data[-1], nulls[-1]), int(local[-1])
            yield pa.RecordBatch.from_arrays(batch.columns + [pa.array(local, pa.int64())],
                                             names=batch.schema.names + ["_emp_local"])

    return rank


def dense_rank_by(df: DataFrame, column: str, name: str, descending: bool = True,
                  partitions: int | None = None) -> DataFrame:
    """Add ``name``: dense rank of ``column`` over all rows (ties share a rank, no gaps,
    NULL ranks last), as an int.

    One range shuffle sorts the rows by value, with a random tie-breaker so that a value held
    by many rows still spreads over many partitions. Each partition is ranked locally in
    order; a table with one row per partition (distinct values, first and last value) then
    gives each partition its offset, discounting a value that continues from the previous
    partition. No row is joined back on its value, so a very common value causes no skew.
    """
    n = partitions or range_partitions(df)
    order = [_ordered(column, descending), F.col("_emp_spread")]
    ranged = (df.withColumn("_emp_spread", F.rand(41)).repartitionByRange(n, *order)
              .sortWithinPartitions(*order).withColumn("_emp_part", F.spark_partition_id()))
    schema = StructType(ranged.schema.fields + [StructField("_emp_local", LongType())])
    local = materialize(ranged.mapInArrow(_local_dense_rank(column), schema))

    stats = local.groupBy("_emp_part").agg(
        F.max("_emp_local").alias("_emp_distinct"),
        F.min_by(column, "_emp_local").alias("_emp_first"),
        F.max_by(column, "_emp_local").alias("_emp_last"))
    by_part = Window.orderBy("_emp_part")
    stats = stats.withColumn("_emp_prev_last", F.lag("_emp_last").over(by_part)).withColumn(
        "_emp_overlap", F.when(
            (F.row_number().over(by_part) > 1)
            & F.col("_emp_first").eqNullSafe(F.col("_emp_prev_last")), 1).otherwise(0))
    offsets = stats.select(
        "_emp_part",
        (F.coalesce(F.sum("_emp_distinct").over(by_part.rowsBetween(Window.unboundedPreceding,
                                                                     -1)), F.lit(0))
         - F.sum("_emp_overlap").over(by_part.rowsBetween(Window.unboundedPreceding, 0))
         ).alias("_emp_offset"))
    ranked = local.join(F.broadcast(offsets), "_emp_part")
    return ranked.withColumn(name, (F.col("_emp_offset") + F.col("_emp_local")).cast("int")).drop(
        "_emp_part", "_emp_spread", "_emp_local", "_emp_offset")


def _local_runs(column: str):
    """Arrow pass over a sorted partition marking runs of equal values: ``_emp_pos`` is the
    row's position in the partition and ``_emp_run`` the position where its run starts (runs
    are cut at the partition start; the carry table joins them across partitions)."""

    def as_numpy(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        nulls = values.is_null().to_numpy(zero_copy_only=False)
        if pa.types.is_floating(values.type) or pa.types.is_integer(values.type):
            data = values.fill_null(0).to_numpy(zero_copy_only=False)
        else:
            data = np.array(values.to_pylist(), dtype=object)
        return data, nulls

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry, offset, run_start = None, 0, 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                pos = start = np.zeros(0, dtype=np.int64)
            else:
                data, nulls = as_numpy(batch.column(batch.schema.get_field_index(column)))
                prev = np.empty_like(data)
                prev_nulls = np.empty_like(nulls)
                prev[1:], prev_nulls[1:] = data[:-1], nulls[:-1]
                if carry is not None:
                    prev[0], prev_nulls[0] = carry
                both = ~nulls & ~prev_nulls
                same = ((data == prev) & both) | (nulls & prev_nulls)
                if data.dtype.kind == "f":
                    same |= np.isnan(data) & np.isnan(prev) & both
                if carry is None:
                    same[0] = False
                pos = np.arange(n, dtype=np.int64) + offset
                marks = np.where(same, -1, pos)
                if same[0]:
                    marks[0] = run_start
                start = np.maximum.accumulate(marks)
                carry, offset, run_start = (data[-1], nulls[-1]), offset + n, int(start[-1])
            yield pa.RecordBatch.from_arrays(
                batch.columns + [pa.array(pos, pa.int64()), pa.array(start, pa.int64())],
                names=batch.schema.names + ["_emp_pos", "_emp_run"])

    return runs


def count_below(df: DataFrame, column: str, name: str, descending: bool = False,
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: the number of rows whose ``column`` is strictly smaller (strictly larger
    with ``descending``). Rows with a NULL value get NULL.

    Rows are sorted by one range shuffle (a random tie-breaker spreads a common value over
    partitions). A row's count is the global position where its run of equal values starts;
    inside a partition that is found in order, and a table with one row per partition (row
    count, first and last value, start of the last run) carries runs that cross partition
    boundaries. Nothing is joined back on the value, so a value most rows share (such as a
    frequency of one) causes no skew.
    """
    n = partitions or range_partitions(df)
    order = [_ordered(column, descending), F.col("_emp_spread")]
    ranged = (df.withColumn("_emp_spread", F.rand(43)).repartitionByRange(n, *order)
              .sortWithinPartitions(*order).withColumn("_emp_part", F.spark_partition_id()))
    schema = StructType(ranged.schema.fields + [StructField("_emp_pos", LongType()),
                                                StructField("_emp_run", LongType())])
    local = materialize(ranged.mapInArrow(_local_runs(column), schema))

    stats = local.groupBy("_emp_part").agg(
        F.count(F.lit(1)).alias("_emp_n"),
        F.min_by(column, "_emp_pos").alias("_emp_first"),
        F.max_by(column, "_emp_pos").alias("_emp_last"),
        F.max("_emp_run").alias("_emp_last_run"))
    by_part = Window.orderBy("_emp_part")
    before = by_part.rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumns({
        "_emp_offset": F.coalesce(F.sum("_emp_n").over(before), F.lit(0)),
        "_emp_continues": (F.row_number().over(by_part) > 1)
        & F.col("_emp_first").eqNullSafe(F.lag("_emp_last").over(by_part)),
    })
    # Global start of each partition's last run; NULL when the partition is one run carried
    # over from the previous one, whose last run it then shares.
    stats = stats.withColumn("_emp_anchor", F.when(
        ~((F.col("_emp_last_run") == 0) & F.col("_emp_continues")),
        F.col("_emp_offset") + F.col("_emp_last_run")))
    stats = stats.withColumn(
        "_emp_first_run", F.when(F.col("_emp_continues"), F.last("_emp_anchor", True).over(
            before)).otherwise(F.col("_emp_offset")))
    offsets = stats.select("_emp_part", "_emp_offset", "_emp_first_run")
    joined = local.join(F.broadcast(offsets), "_emp_part")
    start = F.when(F.col("_emp_run") == 0, F.col("_emp_first_run")).otherwise(
        F.col("_emp_offset") + F.col("_emp_run"))
    return joined.withColumn(name, F.when(F.col(column).isNotNull(), start)).drop(
        "_emp_part", "_emp_spread", "_emp_pos", "_emp_run", "_emp_offset", "_emp_first_run")


def top_k(df: DataFrame, k: int, order: Sequence[Column], position: str = "position") -> DataFrame:
    """The first ``k`` rows in a total order, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at most
    ``k`` rows per partition, so no task sorts the whole input.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(position, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
                    position: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in a total order, numbered from 1.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit before the
    shuffle, so each task forwards at most ``k`` rows per group and a large group never
    reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w)).where(F.col(position) <= k)
