"""Exact histogram of document lengths in tokens, with totals for every context limit.

Documents are encoded once and counted by length. Everything that a choice of context length
depends on follows from this small table: sums from one length upwards tell how many documents
are longer than a limit and so how many tokens cutting there would leave.

Defined results: null and empty texts have length 0. Repeated rows count each. Other columns don't
matter. An empty table gives an empty histogram.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.llm.components import stored

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's words begin and end; the file holds only the merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LENGTHS_IN_BLOCK = 1024


def _encoder(content: bytes):
    import base64

    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("documents", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def encoded_lengths(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """`n_tokens` of each row's whole text. `tokenizer` is a file of byte-pair ranks, read on the
    driver and sent to the executors once."""
    with open(tokenizer, "rb") as file:
        content = docs.sparkSession.sparkContext.broadcast(file.read())

    def lengths(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(content.value)
        for part in parts:
            yield pd.DataFrame({"n_tokens": [len(encoder.encode_ordinary(t)) if t else 0 for t in part["text"]]})

    return docs.select(docs[f"`{text}`"].cast("string").alias("text")).mapInPandas(lengths, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row for each length that occurs, read as a context limit of `n_tokens`.

    `documents` have just that length, `documents_longer` exceed it, `quantile` is the share of
    documents that fit, `tokens` are those of documents that fit, and `tokens_truncated` those of
    all documents after cutting each at the limit.
    """
    counts = lengths.groupBy("n_tokens").agg(F.count("*").alias("documents")).withColumn(
        "block", F.floor(F.col("n_tokens") / LENGTHS_IN_BLOCK))
    # Small from here on, and kept, so that no text is encoded twice.
    counts = stored(counts.withColumn("sum", F.col("n_tokens") * F.col("documents")))
    # Sums over blocks of lengths first, so that no task sums up all lengths.
    upwards = Window.orderBy(F.desc("block"))
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("sum").alias("s"))
    everywhere = Window.partitionBy()
    above = blocks.select("block", F.sum("d").over(everywhere).alias("all_documents"),
                          F.sum("s").over(everywhere).alias("all_tokens"), (F.sum("d").over(upwards) - F.col("d")).alias("d_above"),
                          (F.sum("s").over(upwards) - F.col("s")).alias("s_above"))
    inside = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    longer = F.col("d_above") + F.sum("documents").over(inside) - F.col("documents")
    tokens_longer = F.col("s_above") + F.sum("sum").over(inside) - F.col("sum")
    table = counts.join(above, "block").select(
        "n_tokens", "documents", longer.alias("documents_longer"), tokens_longer.alias("tokens_longer"),
        "all_documents", "all_tokens")
    fitting = F.col("all_tokens") - F.col("tokens_longer")
    return table.select(
        "n_tokens", "documents", "documents_longer",
        (1 - F.col("documents_longer") / F.col("all_documents")).alias("quantile"), fitting.alias("tokens"),
        (fitting + F.col("documents_longer") * F.col("n_tokens")).alias("tokens_truncated"))


def document_lengths(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The length histogram of all documents."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return length_histogram(encoded_lengths(docs, file))
