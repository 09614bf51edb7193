"""From raw documents to shards of training data.

Each stage takes the documents that the one before it kept, as a table read from storage, and
returns those that it keeps. The last stage adds `shard` and `slot`, which say where in the
training data a document stands.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from flowmart.llm import decontaminate, mixing, near_duplicates, quality_rules, sharding
from flowmart.session import checkpoint_root


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that break a quality rule."""
    return quality_rules.good_documents(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return near_duplicates.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold much of the benchmark."""
    return decontaminate.clean_documents(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes as many documents as the weights of crawled and curated text allow, each at most once,
    so that what the deduplication removed doesn't come back."""
    mixed = mixing.mix(docs, mixing.source_path(), mixing.words(), share=None)
    return mixed.select(*docs.columns)


def in_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deals the documents out to shards in random order."""
    return sharding.shuffle_into_shards(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near-duplicates", one_of_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("source mix", mixed_sources),
    ("shards", in_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents in `tables_dir`, each written to the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
