"""Per-key running totals and previous values that do not gather a key in one task.

A window partitioned by key sends every row of a key to one task, so a key holding a third of
the rows stalls the job. Here rows are range-partitioned on ``(key, order...)``, which splits
even the largest key over many partitions; each partition is scanned in order with Arrow and numpy
(cumulative count, cumulative sum and previous value inside the partition), and the only
cross-partition work is a carry for the first key of each partition: the count, sum and last
value of that key in earlier partitions. The carry table has one row per partition, so
broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from emporium.operators.indexing import range_partitions
from emporium.session import materialize


def _local_scan(key: str, value: str, mark: str):
    """Arrow scan of one sorted partition: running count and sum per key and the previous
    mark. Only the key, value and mark columns are converted; state carries across batches.
    Everything the function needs is defined inside it, so it ships to the workers by value.
    """

    def column(batch: pa.RecordBatch, name: str) -> pa.Array:
        return batch.column(batch.schema.get_field_index(name))

    def numbers(values: pa.Array, fill: float) -> np.ndarray:
        return values.cast(pa.float64()).fill_null(fill).to_numpy(zero_copy_only=False)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                seq, csum, prev = (np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
            else:
                keys = np.array(column(batch, key).to_pylist(), dtype=object) if not (
                    pa.types.is_integer(column(batch, key).type)) else column(
                    batch, key).to_numpy(zero_copy_only=False)
                vals = numbers(column(batch, value), 0.0)
                marks = numbers(column(batch, mark), np.nan)
                new = np.ones(n, dtype=bool)
                new[1:] = keys[1:] != keys[:-1]
                continues = carry is not None and keys[0] == carry[0]
                if continues:
                    new[0] = False
                positions = np.arange(n)
                start = np.maximum.accumulate(np.where(new, positions, 0))
                seq = positions - start + 1
                # Summed key by key: another key's amounts never enter, not even as rounding.
                csum = pd.Series(vals).groupby(start).cumsum(skipna=False).to_numpy(copy=True)
                prev = np.empty(n)
                prev[0] = np.nan
                prev[1:] = marks[:-1]
                prev[new] = np.nan
                if continues:
                    first = np.cumsum(new) == 0
                    seq[first] = positions[first] + 1 + carry[1]
                    csum[first] += carry[2]
                    prev[0] = carry[3]
                carry = (keys[-1], int(seq[-1]), float(csum[-1]), marks[-1])
            yield pa.RecordBatch.from_arrays(
                batch.columns + [pa.array(seq, pa.int64()), pa.array(csum, pa.float64()),
                                 pa.array(prev, pa.float64(), mask=np.isnan(prev))],
                names=batch.schema.names + ["_emp_seq", "_emp_sum", "_emp_prev"])

    return scan


def running_by_key(df: DataFrame, key: str, order: Sequence[str], value: str, mark: str,
                   partitions: int | None = None) -> DataFrame:
    """Add per-key running columns in ``order`` (rows with a NULL key are dropped):

    * ``seq``: position of the row within its key, from 1;
    * ``running_sum``: sum of ``value`` (NULL counted as 0) over the key's rows up to and
      including this one;
    * ``previous_mark``: ``mark`` (a numeric column) of the key's previous row, NULL on its
      first row.
    """
    n = partitions or range_partitions(df)
    sort = [F.col(key)] + [F.col(c) for c in order]
    # The scanned rows are read twice (partition statistics, then the carry join), so they
    # are checkpointed once; the range shuffle feeding them runs a single time.
    ranged = (df.where(F.col(key).isNotNull()).repartitionByRange(n, *sort)
              .sortWithinPartitions(*sort).withColumn("_emp_part", F.spark_partition_id()))

    schema = StructType(ranged.schema.fields + [
        StructField("_emp_seq", LongType()), StructField("_emp_sum", DoubleType()),
        StructField("_emp_prev", DoubleType())])
    local = materialize(ranged.mapInArrow(_local_scan(key, value, mark), schema))

    last = F.max_by(F.struct(F.col(key).alias("k"), F.col("_emp_seq").alias("n"),
                             F.col("_emp_sum").alias("s"), F.col(mark).cast("double").alias("m")),
                    F.struct(F.col(key), F.col("_emp_seq")))
    stats = local.groupBy("_emp_part").agg(F.min(key).alias("_emp_first"), last.alias("_emp_last"))
    # Partitions that end with the same key follow each other, so running totals over them give
    # what the next partition carries on with.
    same_key = Window.partitionBy("_emp_last.k").orderBy("_emp_part")
    before = stats.select("_emp_part", "_emp_first", F.struct(
        F.col("_emp_last.k").alias("k"), F.sum("_emp_last.n").over(same_key).alias("n"),
        F.sum("_emp_last.s").over(same_key).alias("s"), F.col("_emp_last.m").alias("m")).alias(
        "_emp_total")).withColumn("_emp_before", F.lag("_emp_total").over(
            Window.orderBy("_emp_part")))
    carry = before.where(F.col("_emp_before.k") == F.col("_emp_first")).select(
        "_emp_part", "_emp_first", F.col("_emp_before.n").alias("_emp_cn"),
        F.col("_emp_before.s").alias("_emp_cs"), F.col("_emp_before.m").alias("_emp_cm"))

    joined = local.join(F.broadcast(carry), "_emp_part", "left")
    carried = F.col("_emp_first").isNotNull() & (F.col(key) == F.col("_emp_first"))
    return joined.withColumns({
        "seq": F.when(carried, F.col("_emp_seq") + F.col("_emp_cn")).otherwise(F.col("_emp_seq")),
        "running_sum": F.when(carried, F.col("_emp_sum") + F.col("_emp_cs")).otherwise(
            F.col("_emp_sum")),
        "previous_mark": F.when(carried & (F.col("_emp_seq") == 1), F.col("_emp_cm")).otherwise(
            F.col("_emp_prev")),
    }).drop("_emp_part", "_emp_seq", "_emp_sum", "_emp_prev", "_emp_first", "_emp_cn",
            "_emp_cs", "_emp_cm")
