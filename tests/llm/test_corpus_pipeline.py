"""The whole pipeline over the small tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_columns_and_most_documents(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    found = corpus_pipeline.run(spark, sf_small)
    assert found.columns == [*docs.columns, "shard", "slot"]
    assert found.join(docs, docs.columns, "left_anti").count() == 0
    assert found.select("doc_id").distinct().count() >= 0.4 * docs.count()
    assert found.select("shard").distinct().count() == 8
