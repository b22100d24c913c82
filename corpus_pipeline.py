"""Corpus preparation in five stages, each stored before the next one reads it.

Run it on a folder that holds ``documents.parquet``:

    from corpus_pipeline import run
    run(spark, "hdfs:///data/corpus")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fallwatch.llm import byte_bpe, language, mixing, near_duplicates, quality
from fallwatch.session import scratch_path
from fallwatch.sources.tables import read_table


def keep_identified_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.keep_identified(docs)


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Sample documents to the target shares of sources, languages and topics."""
    return mixing.sample_mixture(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return byte_bpe.encode_documents(docs)


STAGES = [
    ("language", keep_identified_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the token ids of those that remain.

    Stage results are Parquet tables under the shared checkpoint folder.
    """
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
