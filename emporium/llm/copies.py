"""Exact copies of texts by progressive refinement.

Texts can only be equal if their lengths are, then if their beginnings are, and then if the
whole is. Each step looks closer at the rows the one before left open: the beginning is hashed
only where another text has the same length, the full text only where another has the same
length and beginning. What the groups leave open is passed on as a bounded bitmap, so texts are
settled where they are read and only likely copies are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.bitfilter import flag_possible, key_bits
from emporium.llm.storage import stored


def mark_copies(rows: DataFrame, key: str, text: str, prefix_chars: int = 256,
                keep_largest: bool = True) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row.

    Of rows with equal text the one with the largest ``key`` stays (or the smallest); a text
    that occurs once keeps itself. NULL counts as the empty text. Of rows that share both key and
    text any one stays; rows without a key stay only where no copy has one, and then one of them
    does. Columns of the three names
    are replaced. ``rows`` is read several times and must be the same each time.
    """
    rows = rows.drop("keep_id", "group_size", "kept")
    body = F.coalesce(F.col(text), F.lit(""))
    length = F.octet_length(body)
    beginning = F.xxhash64(F.substring(body, 1, prefix_chars))

    def repeated(df: DataFrame, *by: str) -> DataFrame:
        return df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")

    lengths = repeated(rows.select(length.alias("_length")), "_length")
    same_length = flag_possible(rows.select(text), key_bits(lengths, F.col("_length")),
                                "_open", length).where("_open")
    starts = repeated(same_length.select(length.alias("_length"), beginning.alias("_start")),
                      "_length", "_start")
    start_bits = stored(key_bits(starts, F.col("_length"), F.col("_start")), "copy-bits")

    flagged = flag_possible(rows, start_bits, "_open", length, beginning)
    alone = flagged.where("not _open").withColumns({
        "keep_id": F.col(key), "group_size": F.lit(1).cast("long"), "kept": F.lit(True)})
    likely = flagged.where("_open").withColumn("_digest", F.sha2(body.cast("binary"), 256))
    # Written first, so that the join below can split a group holding a large share of all rows.
    best, rows_of_best = (F.max, F.max_by) if keep_largest else (F.min, F.min_by)
    same_key = likely.groupBy(F.col("_digest").alias("_group"), F.col(key).alias("_key")).agg(
        F.count(F.lit(1)).alias("_n"))
    groups = stored(same_key.groupBy("_group").agg(
        best("_key").alias("keep_id"), F.sum("_n").alias("group_size"),
        F.coalesce(rows_of_best("_n", "_key"), F.sum("_n")).alias("_tied")), "copy-groups")
    grouped = likely.join(groups, F.col("_digest") == F.col("_group")).withColumn(
        "kept", F.col(key).eqNullSafe(F.col("keep_id")))
    if not groups.where("_tied > 1").isEmpty():
        tied = F.col("kept") & (F.col("_tied") > 1)
        turn = F.row_number().over(Window.partitionBy("_digest").orderBy("_digest"))
        grouped = grouped.where(~tied).unionByName(
            grouped.where(tied).withColumn("kept", turn == 1))
    return alone.unionByName(grouped.drop("_digest", "_group", "_tied")).drop("_open")
