"""Uniform shuffle into shards of exact size by a communication matrix.

Shuffling a corpus by one global random order would sort everything at once. Here each source
partition first draws how many of its rows go to each shard: a matrix whose rows add up to the
partition sizes and whose columns to the shard sizes, drawn from the multivariate
hypergeometric law that a uniform permutation would give. Then every partition permutes its
rows and deals them out by its counts, and every shard permutes what it gets. The result is a
uniform random order of all rows, and shard sizes differ by one at most.

Only the counts, one number for each partition and shard, pass through the driver. A shard is
permuted in blocks that its rows choose at random, so its size isn't bound by one task. The blocks
follow each other, each beginning where the counts of those before it end.

Defined results: null texts and ids are rows like any other. Rows that are equal in all columns
take places of their own. An empty table gives an empty result. Columns of the input named
`shard` or `slot` are replaced.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.llm.rows import packed, unpacked

SHARDS = 16
LEAST_PARTITIONS = 64
ROWS_IN_TASK = 250_000


def draw_hypergeometric(random: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many good items a sample without replacement has, for populations of any size."""
    low, high = max(0, sample - bad), min(good, sample)
    if low == high:
        return low
    total = good + bad
    if total < 1_000_000_000:
        return int(random.hypergeometric(good, bad, sample))
    middle = min(high, max(low, (sample + 1) * (good + 1) // (total + 2)))
    spread = math.sqrt(sample * (good / total) * (bad / total) * max(1, total - sample) / max(1, total - 1))
    # Beyond 40 standard deviations nothing is left that a 64-bit draw could hit.
    k = np.arange(max(low, middle - int(40 * spread) - 40), min(high, middle + int(40 * spread) + 40) + 1,
                  dtype=np.float64)
    steps = np.log((good - k[:-1]) * (sample - k[:-1])) - np.log((k[:-1] + 1) * (bad - sample + k[:-1] + 1))
    chance = np.concatenate([[0.0], np.cumsum(steps)])
    chance = np.cumsum(np.exp(chance - chance.max()))
    return int(k[min(len(k) - 1, np.searchsorted(chance, random.random() * chance[-1], side="right"))])


def communication_matrix(partition_sizes: list[int], shard_sizes: list[int], seed: int) -> list[list[int]]:
    """How many rows go from each partition to each shard."""
    random = np.random.default_rng(seed)
    left = list(shard_sizes)
    matrix = []
    for rows in partition_sizes:
        counts, rest = [], sum(left)
        for room in left:
            rest -= room
            counts.append(draw_hypergeometric(random, room, rest, rows))
            rows -= counts[-1]
        left = [room - n for room, n in zip(left, counts)]
        matrix.append(counts)
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 1) -> DataFrame:
    """`docs` in uniformly random order: `shard` from 0, and `slot`, the place in the shard."""
    columns = [docs[f"`{name}`"].cast("string") for name in docs.columns]
    total = docs.count()
    partitions = LEAST_PARTITIONS + total // ROWS_IN_TASK
    blocks = 1 + total // shards // ROWS_IN_TASK
    rows = packed(docs, partition=F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(partitions)).cast("int"),
                  first=F.xxhash64(F.lit(seed + 1), *columns), second=F.xxhash64(F.lit(seed + 2), *columns))
    sizes = {r["partition"]: r["count"] for r in rows.groupBy("partition").count().collect()}
    matrix = communication_matrix([sizes.get(i, 0) for i in range(partitions)], _even(total, shards), seed)
    ends = docs.sparkSession.createDataFrame(
        [(i, np.cumsum(counts).tolist()) for i, counts in enumerate(matrix)], "partition int, ends array<bigint>")

    permuted = F.row_number().over(Window.partitionBy("partition").orderBy("first", "second"))
    dealt = rows.withColumn("place", permuted).join(F.broadcast(ends), "partition").select(
        "row", "first", "second", F.size(F.filter("ends", lambda end: end < F.col("place"))).alias("shard"),
        F.pmod(F.xxhash64("second"), F.lit(blocks)).alias("block"))
    # Counting needs the keys only; the rows themselves are dealt once.
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    again = F.row_number().over(Window.partitionBy("shard", "block").orderBy("second", "first"))
    placed = dealt.withColumn("again", again).join(F.broadcast(starts), ["shard", "block"]).withColumn(
        "slot", F.col("start") + F.col("again") - 1)
    return unpacked(placed, "shard", "slot")


def _even(total: int, parts: int) -> list[int]:
    return [total // parts + (i < total % parts) for i in range(parts)]


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size on disk (UTF-8 bytes and a line end)
    and a checksum of its text. Shards have equal numbers of rows (law `rows`)."""
    text = F.coalesce("text", F.lit(""))
    light = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(light).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
