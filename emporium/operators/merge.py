"""Merging batches into a keyed table, latest version winning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from emporium.operators.dedup import keep_latest_per_key


def upsert_latest(current: DataFrame | None, batch: DataFrame, keys: Sequence[str],
                  version: str | Column) -> DataFrame:
    """One row per key over the current rows and the batch: the row with the greatest
    ``version`` (rows tied on key and version are taken to be copies; any one is kept).

    New keys are inserted, older versions replaced and newer ones kept, so merging the same
    batch twice changes nothing.
    """
    rows = batch if current is None else current.unionByName(batch.select(*current.columns))
    return keep_latest_per_key(rows, keys, version)
