"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmart.session import checkpoint_root


def stored(df: DataFrame) -> DataFrame:
    """`df` written to the checkpoint folder that all executors share, and read from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b), the component being its least node.

    Alternates two steps until nothing changes. The first links each node's larger neighbours,
    the second its smaller ones, to the least neighbour. Both keep the components, and the
    graph becomes a star around each least node within few rounds. Minima are aggregated
    before the shuffle, so a node with very many neighbours is no burden.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct())
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # The node itself hangs on its least neighbour through that neighbour's own turn.
        larger = larger.where("a <> b").distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(low, "a")
        smaller = joined.select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                F.col("least").alias("b"))
        edges = stored(smaller.where("a <> b").distinct())
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
