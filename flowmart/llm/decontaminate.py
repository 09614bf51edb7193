"""Benchmark decontamination by winnowing.

A document is judged by the benchmark passages that occur in it: every run of `WINDOW` words
of a benchmark item, and every whole item that is shorter. Comparing all runs would move one
hash for each word of the corpus. Winnowing keeps the smallest hash of k words in each sliding
window of w such hashes. Two texts that share k + w - 1 words share a whole window, and so its
smallest hash: no shared run of that length is missed.

The steps:

1. documents and items get fingerprints, with k + w - 1 equal to the length of the run that
   must be found;
2. an equi-join on fingerprints gives each document the items that it may hold;
3. the hits are extended: the document's words are held against all runs of those items.

Words are lower-cased runs of ASCII letters, digits and all characters beyond ASCII.

Defined results: a null or empty text has no words, is never contaminated as a document and
never found as an item. Repeated documents are judged alike, each on its own. Repeated items
count once. An item without an id marks words but isn't listed. An empty benchmark hits
nothing. Columns of the documents that have the name of a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from flowmart.llm.rows import digest, packed, unpacked
from flowmart.llm.words import LETTERS_AND_DIGITS, hashed_words, slices, word_runs
from flowmart.operators.joins import broadcast_if_small

WINDOW = 13


def smallest_hashes(words: np.ndarray, bounds: np.ndarray, window: int) -> list[np.ndarray]:
    """For each text, the distinct smallest hashes of its runs of `window` words."""
    k = window // 2 + 1
    hashes, _ = word_runs(words, bounds, k)
    smallest = hashes.copy()
    for ahead in range(1, min(window - k + 1, len(hashes))):
        np.minimum(smallest[:-ahead], hashes[ahead:], out=smallest[:-ahead])
    return [np.unique(smallest[a:max(a, b - window + 1)]) for a, b in zip(bounds, bounds[1:])]


def _fingerprints(lengths: list[int]):
    """Arrow batches of (key, text) to rows of (key, run length, fingerprints)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for a, b in slices(texts):
                words, bounds = hashed_words(texts.slice(a, b - a), LETTERS_AND_DIGITS)
                for length in lengths:
                    found = smallest_hashes(words, bounds, length)
                    offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])])
                    values = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
                    yield pa.RecordBatch.from_arrays([
                        batch.column("key").slice(a, b - a), pa.array(np.full(b - a, length, np.int32)),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))],
                        names=["key", "length", "hashes"])

    return run


def _with_fingerprints(texts: DataFrame, lengths: list[int]) -> DataFrame:
    """One row for each key, run length and fingerprint of the given (key, text) rows."""
    rows = texts.mapInArrow(_fingerprints(lengths), "key binary, length int, hashes array<bigint>")
    return rows.select("key", "length", F.explode("hashes").alias("hash"))


def _run_hashes(texts: list[str], window: int) -> dict[int, np.ndarray]:
    """Of items: the hashes of their runs by run length."""
    words, bounds = hashed_words(pa.array(texts, pa.large_string()), LETTERS_AND_DIGITS)
    found: dict[int, list[np.ndarray]] = {}
    for a, b in zip(bounds, bounds[1:]):
        if length := int(min(b - a, window)):
            own = words[a:b]
            runs, whole = word_runs(own, np.array([0, len(own)]), length)
            found.setdefault(length, []).append(runs[whole])
    return {length: np.concatenate(runs) for length, runs in found.items()}


def _extended(window: int, id_type: pa.DataType):
    """Adds to each document its words, the words that items cover, and the items found."""

    def items_in(words: np.ndarray, items: list[dict]) -> tuple[int, list]:
        hit, found = np.zeros(len(words) + 1, np.int64), []
        bounds = np.array([0, len(words)])
        runs = {}
        for item in items:
            for length, hashes in _run_hashes([item["text"]], window).items():
                if length not in runs:
                    own, whole = word_runs(words, bounds, length)
                    runs[length] = own[whole]
                at = np.flatnonzero(np.isin(runs[length], hashes))
                if len(at):
                    found.append(item["id"])
                    np.add.at(hit, at, 1)
                    np.add.at(hit, at + length, -1)
        return int((np.cumsum(hit) > 0).sum()), sorted({x for x in found if x is not None})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, items = batch.column("text"), batch.column("items")
            for a, b in slices(texts):
                words, bounds = hashed_words(texts.slice(a, b - a), LETTERS_AND_DIGITS)
                hits = [(0, [])] * (b - a)
                for i in np.flatnonzero(items.slice(a, b - a).is_valid().to_numpy(zero_copy_only=False)):
                    hits[i] = items_in(words[bounds[i]:bounds[i + 1]], items[a + int(i)].as_py())
                yield pa.RecordBatch.from_arrays([
                    batch.column("row").slice(a, b - a), pa.array(np.diff(bounds), pa.int64()),
                    pa.array([n for n, _ in hits], pa.int64()),
                    pa.array([found for _, found in hits], pa.list_(id_type))],
                    names=["row", "n_words", "n_hit", "items"])

    return run


def _judged(docs: DataFrame, benchmark: DataFrame, window: int, text: str, item_id: str,
            item_text: str) -> DataFrame:
    """The packed rows of `docs` with `n_words`, `n_hit` and `items`."""
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).distinct()
    items = items.where(F.col("text").isNotNull())
    length = F.least(F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")), F.lit(window))
    # At most `window` different lengths, whatever the benchmark's size.
    lengths = sorted(r[0] for r in items.select(length.alias("n")).distinct().collect() if r[0])
    # Of the whole row, so that thousands of copies of one text don't share a key.
    keyed = packed(docs, text=docs[f"`{text}`"].cast("string"),
                   key=digest(*[docs[f"`{name}`"] for name in docs.columns]))
    item_key = digest(F.col("id"), F.col("text"))
    # A short item is found by its own length, so only that fingerprint of it counts.
    of_items = _with_fingerprints(items.select(item_key.alias("key"), "text"), lengths).join(
        items.select(item_key.alias("key"), length.alias("length")), ["key", "length"]).select(
        F.col("key").alias("item_key"), "length", "hash")
    of_docs = _with_fingerprints(keyed.select("key", "text"), lengths)
    pairs = of_docs.join(broadcast_if_small(of_items), ["length", "hash"]).select("key", "item_key").distinct()
    texts = items.select(item_key.alias("item_key"), F.struct("id", "text").alias("item"))
    candidates = pairs.join(broadcast_if_small(texts), "item_key").groupBy("key").agg(
        F.collect_list("item").alias("items"))
    judged = keyed.join(candidates, "key", "left").select("row", "text", "items")
    schema = T.StructType([
        judged.schema["row"], T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
        T.StructField("items", T.ArrayType(items.schema["id"].dataType))])
    id_type = to_arrow_type(items.schema["id"].dataType)
    return judged.mapInArrow(_extended(window, id_type), schema)


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """`docs` with `n_words`, `n_hit` (words inside benchmark passages) and `items` (the ids of
    the items found, in order)."""
    return unpacked(_judged(docs, benchmark, window, text, item_id, item_text), "n_words", "n_hit", "items")


def contaminated() -> F.Column:
    """A twentieth or more of a document's words come from the benchmark."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def clean_documents(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text",
                    item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of `docs` that aren't contaminated, with their own columns."""
    return unpacked(_judged(docs, benchmark, window, text, item_id, item_text).where(~contaminated()))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document comes from the benchmark, from how many items, and whether
    that makes it unfit for training. `items_sha256` identifies the set of items."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    names = F.sort_array(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), contaminated().alias("contaminated"))
