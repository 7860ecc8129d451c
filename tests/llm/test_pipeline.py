"""All stages of the corpus pipeline in a row, each against what its operator says about the stage's input."""

import os

import pytest

import corpus_pipeline
from assetlens.llm import bpe, private_data


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages(spark, small):
    stored = spark.read.parquet(f"{small}/documents.parquet")
    found = corpus_pipeline.run(spark, small)
    ids = [r.doc_id for r in found.select("doc_id").collect()]
    assert 50 < len(ids) == len(set(ids)) < stored.count()
    # What is left was redacted, encoded and reads back whole.
    kept = stored.join(found.select("doc_id"), "doc_id", "left_semi")
    want = {r.doc_id: r.text for r in private_data.redact_documents(kept).collect()}
    assert {r.doc_id: r.decoded for r in bpe.decode(found, bpe.tokenizer_definition()).collect()} == want


def test_clean_documents_go_through_the_first_stages(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs, small).columns == docs.columns
        assert stage(spark, docs.limit(0), small).count() == 0
