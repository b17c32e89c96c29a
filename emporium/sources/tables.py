"""Layer tables: write by path, merge schemas, publish by name, read back.

Tables are replaced on every run, so a rerun never accumulates rows. The new rows go to a folder of
their own beside the current one and take its place once they are complete; the two folders take
turns. So a write that stops midway leaves the table as it was. A schema-merging overwrite keeps the columns of the earlier table that the new rows lack (as
NULL), appends new columns at the end and refuses a column whose type changed, before anything
is written. Only the earlier table's schema is read, never its rows, so the overwrite does not
read the path it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from emporium.sources.versions import VersionedTables


class SchemaConflictError(ValueError):
    """A column exists in the table and in the new rows with different types."""


def existing_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> StructType | None:
    """Schema of the table stored at ``path``, or None when no write there has finished yet."""
    try:
        return read_table(spark, path, fmt).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def merge_schema(df: DataFrame, target: StructType | None) -> DataFrame:
    """Shape ``df`` to the target schema extended by its own new columns.

    Target columns keep their order and type; those missing from ``df`` are NULL. Columns
    new to the target follow at the end in ``df``'s order. A type mismatch raises
    :class:`SchemaConflictError`.
    """
    if target is None:
        return df
    incoming = {f.name: f.dataType for f in df.schema.fields}
    conflicts = [
        f"{f.name}: table has {f.dataType.simpleString()}, rows have "
        f"{incoming[f.name].simpleString()}"
        for f in target.fields if f.name in incoming and incoming[f.name] != f.dataType
    ]
    if conflicts:
        raise SchemaConflictError("; ".join(conflicts))
    known = set(target.fieldNames())
    columns = [
        F.col(f.name) if f.name in incoming else F.lit(None).cast(f.dataType).alias(f.name)
        for f in target.fields
    ]
    columns += [F.col(name) for name in df.columns if name not in known]
    return df.select(*columns)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", merge: bool = True,
                partition_by: list[str] | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df``; with ``merge`` keep its earlier columns.

    ``options`` pass straight to the writer.
    Returns the shaped DataFrame that was written.
    """
    shaped = merge_schema(df, existing_schema(df.sparkSession, path, fmt) if merge else None)
    table = VersionedTables(df.sparkSession, path, fmt)
    state = table.state()
    folder = "b" if state["parts"].get("") == ["a"] else "a"
    state["parts"] = {"": [table.write(shaped, "", folder, options, partition_by)]}
    table.commit(state)
    return shaped


def publish_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Register the table at ``path`` under ``name`` (``database.table``) for SQL users."""
    VersionedTables(spark, path, fmt).publish("", name)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a layer table by path; plain files that another program wrote there will do as well."""
    table = VersionedTables(spark, path, fmt)
    parts = table.state()["parts"].get("")
    return table.read_parts(parts) if parts else spark.read.format(fmt).load(path)


def save_layer(df: DataFrame, path: str, name: str | None = None, fmt: str = "parquet",
               merge: bool = True) -> DataFrame:
    """Write a layer table once, optionally publish it by name, and return it read back.

    Reading the written files back (instead of reusing ``df``) means later steps see exactly
    the stored rows and never recompute non-deterministic columns such as surrogate keys.
    """
    spark = df.sparkSession
    write_table(df, path, fmt=fmt, merge=merge)
    if name:
        publish_table(spark, name, path, fmt)
    return read_table(spark, path, fmt)
