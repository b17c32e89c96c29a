"""Incremental order jobs: new order files are processed as they land.

Every job reads the landing folder as a file stream with the declared export schema and keeps
its progress in a checkpoint folder, so a restart resumes where the last committed batch ended.
Sinks are written per micro-batch into ``<table>/batch_id=<n>``, replacing that folder: a batch
replayed after a failure overwrites its own output instead of adding to it, so rows are
neither lost nor repeated. Running totals are merged as they grow (see :func:`write_totals`).

Stateful jobs (running totals, deduplication, daily revenue) keep their state in Spark's state
store, which lives in the checkpoint folder; on a cluster set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider so large state stays
off the heap.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.functions.baskets import parse_basket
from emporium.functions.casting import to_number
from emporium.functions.timeparts import parse_instant, utc_date
from emporium.operators.dedup import keep_latest_per_key
from emporium.operators.indexing import with_row_index
from emporium.operators.ranking import dense_rank_by
from emporium.plans.marts import customer_line_measures, is_success, with_line_measures
from emporium.plans.orders import is_failed
from emporium.plans.silver import LINE_COLUMNS, expand_baskets, line_items, orders_without_lines
from emporium.sources.exports import ORDER_SCHEMA
from emporium.sources.tables import read_table, write_table

# transaction_id = (batch_id + 1) * 2^40 + position of the order row in its batch: unique
# across batches for up to 2^40 order rows per batch and 2^23 batches.
BATCH_KEY_SHIFT = 40

# Batches of running totals stored one by one before they are merged into one table.
MERGE_EVERY = 16


def order_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw order rows."""
    reader = spark.readStream.schema(ORDER_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "csv":
        # A file whose header differs from the declared columns is an error; without this its
        # values would be taken by position.
        reader = reader.option("header", "true").option("enforceSchema", "false")
    return reader.load(landing)


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")


def _start(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
           mode: str = "append", available_now: bool = True,
           interval: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval or "1 minute")
    return writer.foreachBatch(handler).start()


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All rows written by a per-batch sink, with their ``batch_id``."""
    return spark.read.parquet(table)


def start_order_lines(spark: SparkSession, landing: str, lines_table: str,
                      quarantine_table: str, checkpoint: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Expand each batch of new order rows into order lines and quarantine the rows without
    lines. Keys are unique across batches (see ``BATCH_KEY_SHIFT``)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            offset = (batch_id + 1) << BATCH_KEY_SHIFT
            keyed = with_row_index(batch, "_row", start=offset).withColumns({
                "transaction_id": F.col("_row"),
                "_basket": parse_basket("product_metadata"),
            })
            _write_batch(expand_baskets(keyed), lines_table, batch_id)
            _write_batch(orders_without_lines(batch), quarantine_table, batch_id)
        finally:
            batch.unpersist()

    stream = order_stream(spark, landing, fmt, max_files_per_trigger)
    return _start(stream, checkpoint, handle, available_now=available_now)


def stored_order_lines(spark: SparkSession, lines_table: str) -> DataFrame:
    """The order lines appended so far."""
    return read_batches(spark, lines_table).select(*LINE_COLUMNS)


def write_totals(batch: DataFrame, table: str, batch_id: int, keys: list[str],
                 merge_every: int = MERGE_EVERY) -> None:
    """Store one batch of changed totals; the table never holds more than ``merge_every + 2`` parts.

    Batches take turns in a fixed set of parts. Before the first of them is used again, the
    latest row of every key goes into one of two merged parts, so a part is only replaced once
    its rows are held elsewhere, and a batch replayed after a stop finds all it needs.
    """
    rows = batch.withColumn("written_by", F.lit(batch_id).cast("long"))
    turn, place = divmod(batch_id, merge_every)
    part = f"recent-{place}"
    if turn and not place:
        part = f"merged-{turn % 2}"
        earlier = batch.sparkSession.read.parquet(table).where(F.col("part") != part)
        rows = keep_latest_per_key(earlier.select(*rows.columns).unionByName(rows), keys,
                                   "written_by")
    rows.write.mode("overwrite").parquet(f"{table.rstrip('/')}/part={part}")


def _start_totals(stream: DataFrame, table: str, checkpoint: str, keys: list[str],
                  available_now: bool) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_totals(batch, table, batch_id, keys)

    return _start(stream, checkpoint, handle, mode="update", available_now=available_now)


def current_totals(spark: SparkSession, table: str, keys: list[str]) -> DataFrame:
    """Latest totals per key from an update-mode sink (the row of the highest batch)."""
    rows = spark.read.parquet(table).drop("part")
    return keep_latest_per_key(rows, keys, "written_by").drop("written_by")


def start_customer_rank(spark: SparkSession, landing: str, customers: DataFrame, table: str,
                        ranking: str, checkpoint: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the line-weighted ranking of ``customers`` (clean, one row per id) up to date.

    Each batch adds its changed customers to the running measures in ``table`` and replaces the
    table at ``ranking``. It ranks all customers anew, so long triggers suit it.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_totals(batch, table, batch_id, ["customer_id"])
        measures = current_totals(spark, table, ["customer_id"])
        ranked = dense_rank_by(with_line_measures(customers.select("customer_id"), measures),
                               "total_spent", "customer_rank_by_revenue")
        write_table(ranked, ranking, merge=False)

    lines = line_items(order_stream(spark, landing, fmt, max_files_per_trigger))
    return _start(customer_line_measures(lines), checkpoint, handle, mode="update",
                  available_now=available_now)


def current_ranking(spark: SparkSession, ranking: str) -> DataFrame:
    """The ranking as of the last finished batch."""
    return read_table(spark, ranking)


def start_customer_spend(spark: SparkSession, landing: str, table: str, checkpoint: str,
                         fmt: str = "parquet", max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Running successful line count and line-weighted spend per customer id."""
    lines = line_items(order_stream(spark, landing, fmt, max_files_per_trigger))
    totals = lines.where(is_success()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("total_amount").alias("total_spent"))
    return _start_totals(totals, table, checkpoint, ["customer_id"], available_now)


def start_product_sales(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        fmt: str = "parquet", max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Running units, line-weighted revenue and line count per product id."""
    lines = line_items(order_stream(spark, landing, fmt, max_files_per_trigger))
    totals = lines.where(is_success() & F.col("product_id").isNotNull()).groupBy(
        "product_id").agg(
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum("total_amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"))
    return _start_totals(totals, table, checkpoint, ["product_id"], available_now)


def _event_key(orders: DataFrame) -> DataFrame:
    return orders.withColumn("_event_ts", parse_instant("created_at"))


def start_order_dedup(spark: SparkSession, landing: str, table: str, checkpoint: str,
                      fmt: str = "parquet", max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Pass each ``(booking_id, created_at)`` event once, however late a copy arrives.

    The set of seen events is the deduplication state; with no watermark it is never
    trimmed, which is what 'however late' requires.
    """
    events = _event_key(order_stream(spark, landing, fmt, max_files_per_trigger))
    fresh = events.dropDuplicates(["booking_id", "_event_ts"]).drop("_event_ts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, table, batch_id)

    return _start(fresh, checkpoint, handle, available_now=available_now)


def passed_events(spark: SparkSession, table: str) -> DataFrame:
    """The events passed so far, with the export's columns."""
    return read_batches(spark, table).select(*ORDER_SCHEMA.fieldNames())


def start_daily_revenue(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        fmt: str = "parquet", max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Per UTC day of the event: successful orders and revenue, revised as late rows land.

    Re-sent copies are dropped first, however late they come, so the state keeps every event.
    """
    events = _event_key(order_stream(spark, landing, fmt, max_files_per_trigger))
    fresh = events.dropDuplicates(["booking_id", "_event_ts"])
    ok: Column = is_success()
    daily = fresh.groupBy(utc_date("_event_ts").alias("order_date")).agg(
        F.count(F.when(ok, F.lit(1))).alias("orders"),
        F.coalesce(F.sum(F.when(ok, to_number("total_amount"))), F.lit(0.0)).alias("revenue"))
    return _start_totals(daily, table, checkpoint, ["order_date"], available_now)


def start_payment_attempts(spark: SparkSession, landing: str, table: str, checkpoint: str,
                           fmt: str = "parquet", max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Per booking: its first failed payment, the times of its successful ones and its latest row.

    All success times are kept, because a failure that arrives late may move the day in which a
    success counts.
    """
    rows = order_stream(spark, landing, fmt, max_files_per_trigger).withColumn(
        "created_ts", parse_instant("created_at")).where("created_ts is not null")
    failure = F.struct(F.col("created_ts").alias("failed_at"), "customer_id", "payment_method",
                       to_number("total_amount").alias("total_amount"))
    attempts = rows.groupBy("booking_id").agg(
        F.min(F.when(is_failed(), failure)).alias("failure"),
        F.collect_set(F.when(is_success(), F.col("created_ts"))).alias("successes"),
        F.max("created_ts").alias("latest"))
    return _start_totals(attempts, table, checkpoint, ["booking_id"], available_now)


def unrecovered_payments(spark: SparkSession, table: str) -> DataFrame:
    """Bookings whose first failed payment was not made good within 24 hours.

    A booking appears once rows from a day after its failure have arrived, and disappears again
    when a success within that day arrives late.
    """
    attempts = current_totals(spark, table, ["booking_id"])
    now = attempts.agg(F.max(F.unix_micros("latest"))).first()[0]
    failed_at = F.col("failure.failed_at")
    day_after = failed_at + F.expr("interval 24 hours")
    recovered = F.exists("successes", lambda paid: paid.between(failed_at, day_after))
    return attempts.where(~recovered & (F.unix_micros(day_after) <= F.lit(now))).select(
        "booking_id", "failure.*")
