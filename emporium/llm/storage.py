"""Intermediate tables and files in the shared folder the cluster names for checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame

from emporium.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and continue from the written rows.

    Cuts the lineage: a lost executor recomputes nothing upstream, and rows that depend on how
    the input was split stay as they were written. The folder is left to the retention rules
    of the checkpoint storage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def open_file(path: str, mode: str):
    """Open a file of shared storage from a task, for reading (``"r"``) or writing (``"w"``).

    Takes local paths, ``file:`` URIs and every scheme pyarrow knows, such as s3, gs and hdfs.
    """
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    if "://" in path:
        system, path = fs.FileSystem.from_uri(path)
    else:
        system = fs.LocalFileSystem()
    if mode == "w":
        system.create_dir(path.rpartition("/")[0], recursive=True)
        return system.open_output_stream(path, compression=None)
    return system.open_input_file(path)
