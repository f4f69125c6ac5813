"""The corpus pipeline from raw documents to sequences."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, left = left, stage(spark, left, sf001).cache()
        assert left.columns == docs.columns, name
        assert 0 < left.count() <= before.count()
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.select("doc_id").distinct().count() == left.count() < docs.count()
