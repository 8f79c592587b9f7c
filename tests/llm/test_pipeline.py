"""The corpus pipeline over whole test tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_shrink_the_corpus(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, odd), "stage")
        assert docs.columns == columns, name
        assert 0.8 * count < docs.count() < count, name
        count = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == count


def test_run_returns_sequences(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).where("length > 1024").count() == 0
