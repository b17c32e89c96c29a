"""The corpus pipeline over the small odd sample."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from emporium.llm import jobs


def test_stages_hand_on_documents_and_only_remove(spark, odd_dir):
    docs = jobs.table(spark, odd_dir, "documents")
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir).cache()
        assert docs.columns == columns, name
        assert 0.8 * left <= docs.count() <= left, name
        left = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, odd_dir)
    assert pieces.select("doc_id").distinct().count() == left


def test_stages_leave_columns_of_the_same_names_alone(spark, odd_dir, docs):
    # Made-up values under the names that the stages use for their own columns.
    names = ("kept", "leaks", "toxicity", "keep_id", "component", "_open")
    rows = docs.select("doc_id", "text", *[F.lit("own").alias(name) for name in names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, rows, odd_dir)
        assert left.columns == rows.columns, name
        assert {tuple(r) for r in left.select(*names).distinct().collect()} == {
            ("own",) * len(names)}, name
        assert stage(spark, rows.limit(0), odd_dir).count() == 0, name


def test_the_whole_run_packs_every_document_once(spark, odd_dir):
    pieces = corpus_pipeline.run(spark, odd_dir)
    docs = jobs.table(spark, odd_dir, "documents")
    packed = pieces.groupBy("doc_id").agg(F.sum("length").alias("n"),
                                          F.max("tokens").alias("tokens"))
    assert packed.where("n != tokens").count() == 0
    assert 0 < packed.join(docs, "doc_id").count() == packed.count()
