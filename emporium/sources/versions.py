"""Tables that change all at once or not at all.

A folder of tables has a numbered list of states. A state names, for every table, the part folders
that make it up, and may hold notes such as the batches applied so far. New rows go to new folders;
only when all of them are complete is the next state put in place, by renaming one small file. So
readers see the tables before or after an update and never between, and an update that stops midway
leaves them as they were and can simply run again.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import DataFrame, SparkSession

STATES = "_states"


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """The file system that holds a path, and the path as it knows it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; none if it does not exist."""
    files, folder = hadoop_path(spark, path)
    if not files.exists(folder):
        return []
    return [entry.getPath().getName() for entry in files.listStatus(folder)]


class VersionedTables:
    """The tables under ``root``, one folder each."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet") -> None:
        self.spark, self.root, self.fmt = spark, root.rstrip("/"), fmt

    def newest(self) -> int:
        """The number of the current state, 0 before the first."""
        names = folder_names(self.spark, f"{self.root}/{STATES}")
        return max((int(name[:-5]) for name in names if name[:-5].isdigit()), default=0)

    def state(self, number: int | None = None) -> dict[str, Any]:
        """The current state, or an earlier one; ``parts`` lists each table's folders."""
        number = self.newest() if number is None else number
        if not number:
            return {"number": 0, "parts": {}}
        files, path = hadoop_path(self.spark, f"{self.root}/{STATES}/{number:08d}.json")
        stream = files.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(
                stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text) | {"number": number}

    def commit(self, state: dict[str, Any]) -> None:
        """Make ``state``, changed from the current one, the next. Raises an error if another
        update came first; its tables then stand."""
        number = state["number"] + 1
        target = f"{self.root}/{STATES}/{number:08d}.json"
        files, draft = hadoop_path(self.spark, f"{target}.{uuid.uuid4().hex}")
        out = files.create(draft)
        out.write(bytearray(json.dumps(state | {"number": number}), "utf-8"))
        out.close()
        path = hadoop_path(self.spark, target)[1]
        if files.exists(path) or not files.rename(draft, path):
            raise RuntimeError(f"{self.root} was changed by another update")

    def write(self, rows: DataFrame, table: str, folder: str | None = None,
              options: dict[str, str] | None = None, partition_by: list[str] | None = None) -> str:
        """Write rows to a part folder, a new one unless named, and return its name. The table only
        shows them once a state lists it."""
        folder = f"{table}/{folder or uuid.uuid4().hex}".lstrip("/")
        writer = rows.write.mode("overwrite").format(self.fmt).options(**(options or {}))
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{self.root}/{folder}")
        return folder

    def read_parts(self, parts: list[str]) -> DataFrame:
        return self.spark.read.format(self.fmt).load([f"{self.root}/{part}" for part in parts])

    def read(self, table: str) -> DataFrame:
        return self.read_parts(self.state()["parts"][table])

    def publish(self, table: str, name: str) -> None:
        """Let SQL users read the table's current state as ``name`` (``database.table``). The name is a
        view, so it moves from one state to the next in a single step."""
        if parts := self.state()["parts"].get(table):
            publish_files(self.spark, name, self.fmt, f"{self.root}/{{{','.join(parts)}}}"
                          if len(parts) > 1 else f"{self.root}/{parts[0]}")
        elif self.spark.catalog.tableExists(name):
            self.spark.sql(f"DROP VIEW {name}")


def publish_files(spark: SparkSession, name: str, fmt: str, path: str) -> None:
    """Name the files at ``path``, in place of whatever had the name."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.')[0]}`")
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {fmt}.`{path}`")
