"""The whole corpus pipeline over stored tables."""

import os

import corpus_pipeline
from buildscope.llm import contamination, language, near_duplicates


def test_stages_keep_their_promises(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    at = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        at = stage(spark, at, sf001)
        assert at.columns == docs.columns, name
    clean = at.select("doc_id").collect()
    out = corpus_pipeline.run(spark, sf001)
    assert {r.doc_id for r in out.select("doc_id").collect()} <= {r.doc_id for r in clean}
    assert {r.shard for r in out.select("shard").distinct().collect()} == set(range(8))


def test_queries_give_one_row_for_each_document(spark, odd):
    n = spark.read.parquet(os.path.join(odd, "documents.parquet")).count()
    found = near_duplicates.near_duplicate_documents(spark, odd)
    assert found.count() == n and found.where("kept AND doc_id <> component_id").count() == 0
    assert contamination.contamination_of_documents(spark, odd).count() == n
    guess = language.language_of_documents(spark, odd)
    assert guess.count() == n and guess.where("score < 0 OR score > 1 OR lang_pred IS NULL").count() == 0
