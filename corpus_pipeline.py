"""From raw documents to packed training sequences.

Each stage takes the documents the one before kept and returns those it keeps with their columns
unchanged; the last returns the pieces of the packed sequences. A stage's result is written before
the next one reads it, so a lost executor repeats no finished stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm import copies, jobs, leaks, packing, simhash, toxicity
from emporium.llm.bitfilter import without_keys
from emporium.llm.storage import stored


def keep_where(docs: DataFrame, condition: str, judge: Callable[[DataFrame], DataFrame]
               ) -> DataFrame:
    """The documents for which ``condition`` holds on the columns that ``judge`` adds.

    ``judge`` sees only ``doc_id``, ``text`` and one column with all others inside, so documents
    keep their own columns even where ``judge`` uses the same names.
    """
    own = ("doc_id", "text")
    others = F.struct(F.lit(0).alias("_"), *[name for name in docs.columns if name not in own])
    judged = judge(docs.select(*own, others.alias("_document"))).where(condition)
    return judged.select(*[name if name in own else F.col("_document").getField(name).alias(name)
                           for name in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = toxicity.fit_toxicity(docs, "doc_id", "text",
                                  jobs.training_labels(spark, folder, "toxic"))
    return keep_where(docs, "toxicity < 0.5",
                      lambda rows: toxicity.score_toxicity(rows, "text", model))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each set of equal texts."""
    return keep_where(docs, "kept", lambda rows: copies.mark_copies(rows, "doc_id", "text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    found = simhash.near_duplicates(docs, "doc_id", "text")
    return without_keys(docs, "doc_id", found.where("component < doc_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    items = jobs.table(spark, folder, "benchmark")
    return keep_where(docs, "size(leaks) = 0", lambda rows: leaks.find_leaks(
        rows, "text", items, "item_id", "text"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences of 4096 tokens, with their token ids."""
    return packing.pack_texts(docs, "doc_id", "text", jobs.tokenizer("word_bpe_49k.json"),
                              jobs.END_OF_TEXT)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_copies),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
