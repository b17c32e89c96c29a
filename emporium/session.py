"""Session settings and the locations jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution (partition coalescing and skew-join
# splitting at runtime), UTC as the session time zone (the exports carry UTC instants and
# reports group them by UTC calendar date), cleanup of checkpoint files once the DataFrames
# reading them are gone, and a RocksDB state store so large streaming state stays off the heap.
RECOMMENDED_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "emporium", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    ``master`` is left to the launcher when not given, so the same code runs under
    ``spark-submit`` on a cluster and in local mode.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and streams keep their progress under it. The
    setting must point at storage every executor can reach.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark).rstrip('/')}/emporium-{purpose}-{uuid.uuid4().hex}"


def output_root(spark: SparkSession) -> str:
    """Root folder for tables written by the job entry points.

    ``spark.emporium.output.root`` wins when set; otherwise tables go under the session's
    warehouse folder, next to the tables Spark manages itself.
    """
    configured = spark.conf.get("spark.emporium.output.root", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/emporium"


def database_name(spark: SparkSession, default: str = "emporium") -> str:
    """Database the entry points publish their tables in (``spark.emporium.database``)."""
    return spark.conf.get("spark.emporium.database", default)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder now and continue from the written rows.

    Used where a result is read more than once, or where lineage must be cut; a lost
    executor then recomputes nothing upstream. An eager checkpoint runs its input twice
    (once to count, once to write), so the rows are cached for the length of that step only.
    """
    from pyspark import StorageLevel

    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
