"""Near-duplicate texts by MinHash, banding and verification.

Texts are near-duplicates when they share at least `SIMILARITY` of their distinct shingles, the
runs of five words. Groups are the connected components of these links.

1. Every text gets a signature. Each of its distinct shingles starts a Poisson process whose
   arrivals fall into random slots. A slot keeps the shingle that arrives first. All processes have
   the same rate, however often a shingle occurs, so two texts agree in a slot with the probability
   that is verified later, the Jaccard similarity of their distinct shingles. Arrivals stop once they
   are later than the last slot's first.
2. Exact copies are merged into one node before anything else, so that a group of copies costs
   one row.
3. Slots are hashed in bands; texts that share a band are candidates. At similarity 0.8 a pair
   shares none of 20 bands of 4 slots once in 38,000 times.
4. Not all pairs of a band are needed, as links only have to connect a group. First each text is
   verified against the most central text of the bands that it is in: copies of one original are
   less like each other than like the original. Then only pairs that share a band but aren't in one
   group yet are left. Where bounds don't rule a pair out, its shingles are compared within the join,
   so that only near-duplicates leave it.

Words are runs of characters other than ASCII white space, A-Z in lower case. A text of fewer
than five words has one shingle.

Defined results: null texts and texts without words are near-duplicates only of equal texts; null
counts as the empty text. Repeated rows belong to one group. The class is the least id in the
group; null ids count only where a group has no other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.components import components, stored
from flowmart.llm.rows import digest, packed, unpacked
from flowmart.llm.words import BETWEEN_SPACES, hashed_words, mixed, owners, slices, word_runs

SHINGLE = 5
SIMILARITY = 0.8
BANDS = 20
SLOTS_PER_BAND = 4
# Signatures of texts at the required similarity agree in fewer slots than this less than once in
# 100,000 times.
LEAST_AGREEMENT = 0.6


def distinct_shingles(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of many texts: text position, hash."""
    runs, whole = word_runs(words, bounds, SHINGLE)
    text = owners(bounds)
    first = np.zeros(len(words), bool)
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    used = whole | (first & (np.diff(bounds)[text] < SHINGLE))
    runs, text = runs[used], text[used]
    keys = mixed(runs + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, chosen = np.unique(keys, return_index=True)
    return text[chosen], runs[chosen]


def signatures(words: np.ndarray, bounds: np.ndarray, slots: int) -> np.ndarray:
    """For each text, the shingle that arrives first in each slot; zeros for no words."""
    n = len(bounds) - 1
    text, shingle = distinct_shingles(words, bounds)
    arrival = np.zeros(len(text))
    first = np.full(n * slots, np.inf)
    winner = np.zeros(n * slots, np.uint64)
    turn = 0
    while len(text):
        turn += 1
        draw = mixed(shingle + np.uint64(turn * 0xA0761D6478BD642F % 2**64))
        uniform = ((draw >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53
        arrival = arrival - np.log(uniform)
        slot = text * slots + (mixed(draw) % np.uint64(slots)).astype(np.int64)
        earlier = arrival < first[slot]
        np.minimum.at(first, slot[earlier], arrival[earlier])
        wins = earlier & (arrival == first[slot])
        winner[slot[wins]] = shingle[wins]
        # A later arrival of this shingle can't win any more once it comes after the last slot.
        going = arrival < first.reshape(n, slots).max(axis=1)[text]
        text, shingle, arrival = text[going], shingle[going], arrival[going]
    return winner.reshape(n, slots)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of (node, text) to (node, slots), null for texts without words."""
    for batch in batches:
        texts = batch.column("text")
        for a, b in slices(texts):
            words, bounds = hashed_words(texts.slice(a, b - a), BETWEEN_SPACES)
            found = signatures(words, bounds, BANDS * SLOTS_PER_BAND)
            # 32 bits of each winner are enough to compare one slot. The slot's place goes into them, so
            # that slots can be compared as a set.
            found = mixed(found + np.arange(found.shape[1], dtype=np.uint64))
            values = pa.array((found.reshape(-1) >> np.uint64(32)).astype(np.uint32).view(np.int32))
            offsets = pa.array(np.arange(b - a + 1, dtype=np.int32) * found.shape[1])
            empty = pa.array(np.diff(bounds) == 0)
            slots = pa.ListArray.from_arrays(offsets, values)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").slice(a, b - a), pc.if_else(empty, None, slots)], ["node", "slots"])


def shared_part(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two sets of distinct values."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / max(1, len(a) + len(b) - both)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps those of the (a, b, text_a, text_b) rows whose texts are near-duplicates."""

    def shingles(texts: pa.Array) -> list[np.ndarray]:
        words, bounds = hashed_words(texts, BETWEEN_SPACES)
        runs, whole = word_runs(words, bounds, SHINGLE)
        return [np.unique(runs[a:b][whole[a:b]] if b - a >= SHINGLE else runs[a:b][:1])
                for a, b in zip(bounds, bounds[1:])]

    for batch in batches:
        for a, b in slices(batch.column("text_a")):
            part = batch.slice(a, b - a)
            pairs = zip(shingles(part.column("text_a")), shingles(part.column("text_b")))
            near = pa.array([shared_part(x, y) >= SIMILARITY for x, y in pairs], pa.bool_())
            yield part.select(["a", "b"]).filter(near)


def _verify(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The near-duplicates among `pairs` (a, b) of nodes; `texts` has each node's text."""
    sides = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return sides.select("a", "b", "text_a", "text_b").mapInArrow(_verified, "a binary, b binary")


def _ordered(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _leader_pairs(buckets: DataFrame) -> DataFrame:
    """Each node with the leader of most of its bands.

    A band's leader is its most central node, the one whose bands hold the most nodes together.
    """
    rank = F.struct((-F.col("central")).alias("rank"), "node")
    led = buckets.groupBy("band").agg(F.min(rank).alias("leader"))
    pairs = buckets.join(led, "band").where("node <> leader.node").groupBy("node", "leader").count()
    best = pairs.groupBy("node").agg(F.max(F.struct("count", (-F.col("leader.rank")).alias("central"), "leader.node")).alias("best"))
    return best.select(*_ordered(F.col("node"), F.col("best.node"))).distinct()


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow batches of (node, text) to (node, shingles), the distinct ones."""
    for batch in batches:
        for a, b in slices(batch.column("text")):
            part = batch.slice(a, b - a)
            text, shingle = distinct_shingles(*hashed_words(part.column("text"), BETWEEN_SPACES))
            order = np.argsort(text, kind="stable")
            bounds = np.searchsorted(text[order], np.arange(b - a + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(shingle[order].view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("node"), lists], ["node", "shingles"])


def _with_shareable(shingled: DataFrame) -> DataFrame:
    """`shingled` (node, shingles) with the number of shingles that another of its nodes has too."""
    counts = shingled.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.count("*").alias("n"), F.min("node").alias("node"))
    own = counts.where("n = 1").groupBy("node").agg(F.count("*").alias("own"))
    return shingled.join(own, "node", "left").withColumn(
        "shareable", F.size("shingles") - F.coalesce("own", F.lit(0))).drop("own")


def _remaining_links(buckets: DataFrame, found: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """The near-duplicates that share a band but aren't in one group of `found` (node, component)."""
    grouped = buckets.join(found, "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("component"))
    split = grouped.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low <> high").select("band")
    rest = stored(grouped.join(split, "band"))
    nodes = rest.groupBy("node").agg(F.collect_list("band").alias("bands"))
    shingled = stored(texts.join(nodes.select("node"), "node", "left_semi").mapInArrow(
        _shingled, "node binary, shingles array<long>"))
    left = rest.join(nodes.join(signed, "node").join(_with_shareable(shingled), "node"), "node")
    x, y = left.alias("x"), left.alias("y")

    def similar(shared: Column) -> Column:
        return shared >= SIMILARITY * (F.size("x.shingles") + F.size("y.shingles") - shared)

    agreeing = F.size(F.array_intersect("x.slots", "y.slots"))
    # The cheap conditions come first. A pair counts in the least of the bands that it shares.
    return x.join(y, (F.col("x.band") == F.col("y.band")) & (F.col("x.component") < F.col("y.component"))
                  & similar(F.least("x.shareable", "y.shareable"))
                  & (F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.band"))
                  & (agreeing >= LEAST_AGREEMENT * BANDS * SLOTS_PER_BAND)
                  & similar(F.size(F.array_intersect("x.shingles", "y.shingles")))).select(
        *_ordered(F.col("x.node"), F.col("y.node")))


def text_groups(docs: DataFrame, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The packed rows of `docs` with their `node`, one for each different text, and the
    (node, component) of all nodes that have near-duplicates."""
    value = F.coalesce(docs[f"`{text}`"].cast("string"), F.lit(""))
    rows = packed(docs, node=digest(value), text=value)
    signed = stored(rows.select("node", "text").mapInArrow(_signed, "node binary, slots array<int>").where(
        "slots is not null").groupBy("node").agg(F.first("slots").alias("slots")))
    bands = F.array(*[F.xxhash64(F.lit(i), F.slice("slots", 1 + i * SLOTS_PER_BAND, SLOTS_PER_BAND))
                      for i in range(BANDS)])
    banded = signed.select("node", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    sized = stored(banded.join(shared, "band"))
    involved = stored(sized.groupBy("node").agg(F.sum("n").alias("central")))
    buckets = stored(sized.join(involved, "node").select("band", "node", "central"))
    texts = stored(rows.select("node", "text").join(involved, "node").groupBy("node").agg(
        F.first("text").alias("text")))
    links = stored(_verify(_leader_pairs(buckets), texts))
    others = stored(_remaining_links(buckets, components(links), signed, texts))
    return rows, stored(components(links.unionAll(others)))


def duplicate_classes(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with `class_id`, the least id of the group of near-duplicates that a row is in."""
    rows, found = text_groups(docs, text)
    named = rows.drop("text").join(found, "node", "left").withColumn("group", F.coalesce("component", "node"))
    least = named.groupBy("group").agg(F.min(F.col("row").getField(id)).alias("class_id"))
    return unpacked(named.join(least, "group"), "class_id")


def one_of_each(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row for each group of near-duplicates, the one with the least id."""
    rows, found = text_groups(docs, text)
    rows = rows.withColumn("key", digest(*[F.col("row").getField(name) for name in docs.columns]))
    number = F.col("row").getField(id)
    light = rows.select("node", "key", number.isNull().alias("unnamed"), number.alias("id"))
    grouped = light.join(found, "node", "left").groupBy(F.coalesce("component", "node").alias("group"))
    chosen = grouped.agg(F.min(F.struct("unnamed", "id", "key")).alias("least")).select("least.key")
    # Rows that are equal in all columns have the same key, so one of them is left.
    return unpacked(rows.join(chosen, "key", "left_semi").dropDuplicates(["key"]))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that every document is in, named by its least doc_id."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return duplicate_classes(docs.select("doc_id", "text")).select("doc_id", "class_id")
