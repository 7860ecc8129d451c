"""From raw documents to token ids: five stages, each written as Parquet and read again.

Every stage takes ``(spark, docs, folder)``: the documents its predecessor
kept, and the folder with the tables ``labels`` and ``benchmark``.  All but the
last return documents with the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from assetlens.llm import bpe, contamination, near_duplicates, private_data, quality
from assetlens.llm.tables import corpus_table
from assetlens.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs, quality.fit_quality(docs, corpus_table(spark, folder, "labels")))


def first_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates."""
    return near_duplicates.keep_first(docs, shingle_words=5)


def uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    return contamination.keep_clean(docs, corpus_table(spark, folder, "benchmark"))


def without_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return private_data.redact_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with the token ids of their texts."""
    return bpe.encode(docs, bpe.tokenizer_definition())


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", first_of_each_group),
    ("benchmark decontamination", uncontaminated),
    ("private data", without_private_data),
    ("tokens", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the stored documents; what each returns is kept in the shared work folder."""
    docs = corpus_table(spark, folder, "documents")
    target = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{target}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
