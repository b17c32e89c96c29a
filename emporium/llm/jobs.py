"""The training-data jobs over a folder of text tables, with production parameters.

Each takes ``(spark, folder)`` and returns its result over every row of its table. Tokenizer
files are read from the folder named in the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import (
    centroids,
    copies,
    leaks,
    merges,
    packing,
    paragraphs,
    quality,
    records,
    sharding,
    simhash,
    toxicity,
    warc,
)
from emporium.llm.storage import stored
from emporium.session import scratch_path

SHARDS = 40
END_OF_TEXT = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shard of 40, its place there, and its shard if there were one more."""
    body = F.coalesce("text", F.lit("")).cast("binary")
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(body) + 16).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"), F.lit("key").alias("law"))
    weights = dict.fromkeys(range(SHARDS), 1.0)
    rows = sharding.assign_shards(rows, "doc_id", weights)
    rows = sharding.assign_shards(rows, "doc_id", weights | {SHARDS: 1.0}, "grown_shard")
    return sharding.number_slots(rows, "shard", "doc_id").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Documents written as token records in doc_id order, as read back from the files."""
    files = records.write_token_files(
        table(spark, folder, "documents"), "doc_id", "text", tokenizer("byte_bpe_50k.json"),
        scratch_path(spark, "token-records"), END_OF_TEXT)
    return records.read_token_files(files).select(
        F.col("key").alias("doc_id"), "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in sequences of at most 4096 tokens."""
    pieces = packing.pack_texts(table(spark, folder, "documents"), "doc_id", "text",
                                tokenizer("word_bpe_49k.json"), END_OF_TEXT)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("tokens").alias("doc_tokens"), "sequence_id", "offset")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents stay when of every set of equal texts only the latest is kept."""
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    marked = copies.mark_copies(table(spark, folder, "documents").withColumn(
        "text_sha256", digest), "doc_id", "text")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives, as read back from them."""
    marked = warc.mark_revisits(table(spark, folder, "pages"), "page_id", "html")
    archives = warc.write_archives(marked, "page_id", "url", "html", scratch_path(spark, "warc"))
    pages = warc.read_pages(warc.reassemble(warc.read_records(archives)))
    return pages.select(
        F.col("page").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.col("refers_to").cast("long"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest doc_id of its near-duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), "doc_id", "text")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"), F.col("component").alias("component_id"))


def held_out() -> Column:
    """A fifth of the documents, by a hash of the id, whose labels no model may see."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, folder: str, label: str) -> DataFrame:
    return table(spark, folder, "labels").where(~held_out()).select("doc_id", label)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, and the decision at 0.3."""
    rows = table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(rows, "doc_id", "text", training_labels(spark, folder, "quality"))
    return quality.score_quality(rows, "text", model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, the decision at 0.5 and the passages found."""
    rows = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(rows, "doc_id", "text", training_labels(spark, folder, "toxic"))
    return toxicity.score_toxicity(rows, "text", model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), "toxic_passages")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each benchmark item found in each document, with the share of it that is there."""
    found = leaks.find_leaks(table(spark, folder, "documents").select("doc_id", "text"), "text",
                             table(spark, folder, "benchmark"), "item_id", "text")
    return found.select("doc_id", F.inline("leaks")).withColumnRenamed("item", "item_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each paragraph that several documents hold, and the one document that keeps it."""
    return paragraphs.repeated_paragraphs(table(spark, folder, "documents"), "doc_id", "text")


def merged_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Documents encoded by a multilingual byte-level vocabulary, and what their ids decode to."""
    ranks = tokenizer("byte_bpe_multi_50k.tiktoken")
    encoded = merges.encode_texts(table(spark, folder, "documents").select("doc_id", "text"),
                                  "text", ranks).drop("text")
    return merges.decode_ids(encoded, "ids", ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's cluster of eight, in fixed-point numbers, and how tight the clusters are."""
    dimensions = 64
    values = table(spark, folder, "embeddings").where(
        (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: x.isNotNull() & (
            F.abs(x) < float("inf"))))
    points = values.select("vec_id", F.transform("embedding", lambda x: F.floor(
        x.cast("double") * 1024)).alias("point"))
    found = centroids.fit_centroids(points, "vec_id", "point", dimensions)
    placed = centroids.assign_clusters(points, "point", found).where("cluster is not null")
    placed = stored(placed.drop("point"), "clusters")
    # One row per centroid at most.
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    totals = spark.createDataFrame(
        [(number, own, sum(inertia.values()),
          hashlib.sha256(",".join(map(str, found[number])).encode()).hexdigest())
         for number, own in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(totals), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
