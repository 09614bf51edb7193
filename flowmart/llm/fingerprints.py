"""Fingerprints of texts, whose likeness tells how much of their wording two texts share.

A fingerprint is a MinHash signature. Each of its slots permutes all 32-bit hashes of shingles by a
universal hash function and keeps the least value of a text. Two texts agree in a slot with the
probability that is the Jaccard similarity of their shingles, the runs of five words. The share of
equal slots estimates it with a standard error of at most 0.045.

`similar_texts` searches by fingerprint: texts that agree in all slots of a band are candidates,
which are verified on their whole texts. A text at the required similarity is missed once in
20,000 times.

Words are runs of characters other than ASCII white space, A-Z in lower case. A text of fewer than
five words has one shingle.

Defined results: null counts as the empty text. Texts without words are alike, and unlike all
others. Equal texts have equal fingerprints. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmart.llm.components import stored
from flowmart.llm.rows import digest
from flowmart.llm.words import BETWEEN_SPACES, hashed_words, slices, word_runs

SHINGLE = 5
SIMILARITY = 0.8
SLOTS = 128
BANDS = 25
SLOTS_PER_BAND = 5
# Hexadecimal digits of a slot.
DIGITS = 4
# Fingerprints of texts at the required similarity are less alike than this once in 10,000 times.
LEAST_LIKENESS = 0.65

_random = np.random.default_rng(1_997)
_FACTORS = _random.integers(0, 2**31, SLOTS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, SLOTS, dtype=np.uint32)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of `texts`, and where those of each text begin and end."""
    words, bounds = hashed_words(texts, BETWEEN_SPACES)
    runs, used = word_runs(words, bounds, SHINGLE)
    used[bounds[:-1][np.diff(bounds) > 0]] = True
    return runs[used], np.append(0, np.cumsum(used))[bounds]


def signatures(texts: pa.Array) -> np.ndarray:
    """A row of `SLOTS` 16-bit values for each text, zeros for one without words."""
    hashes, bounds = shingles(texts)
    found = np.zeros((len(texts), SLOTS), ">u2")
    filled = np.diff(bounds) > 0
    hashes = (hashes >> np.uint64(32)).astype(np.uint32)
    for slot in range(SLOTS if len(hashes) else 0):
        least = np.minimum.reduceat(hashes * _FACTORS[slot] + _OFFSETS[slot], bounds[:-1][filled])
        # Least values have few high bits set, so they are scrambled before half of the bits go.
        found[filled, slot] = np.maximum((least ^ (least >> 15)) * np.uint32(0x2C1B3C6D) >> 16, 1)
    return found


@F.arrow_udf(T.StringType())
def _fingerprint(texts: pa.Array) -> pa.Array:
    found = [row.tobytes().hex() for a, b in slices(texts) for row in signatures(texts.slice(a, b - a))]
    return pa.array(found, pa.string())


@F.arrow_udf(T.DoubleType())
def _similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    found = []
    for a, b in slices(left):
        (x, x_at), (y, y_at) = (shingles(side.slice(a, b - a)) for side in (left, right))
        for i in range(b - a):
            one, other = np.unique(x[x_at[i]:x_at[i + 1]]), np.unique(y[y_at[i]:y_at[i + 1]])
            both = len(np.intersect1d(one, other, assume_unique=True))
            found.append(both / (len(one) + len(other) - both) if len(one) + len(other) else 1.0)
    return pa.array(found, pa.float64())


def fingerprint(text: Column) -> Column:
    """The fingerprint of `text`, four hexadecimal digits for each slot."""
    return _fingerprint(F.coalesce(text.cast("string"), F.lit("")))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal slots of two fingerprints, 0 to 1; null if one is null."""
    slots = F.sequence(F.lit(0), F.lit(SLOTS - 1))
    equal = F.filter(slots, lambda i: F.substr(a, i * DIGITS + 1, F.lit(DIGITS)) == F.substr(b, i * DIGITS + 1, F.lit(DIGITS)))
    return F.when(a.isNotNull() & b.isNotNull(), F.size(equal) / SLOTS)


def _banded(texts: DataFrame) -> DataFrame:
    size = SLOTS_PER_BAND * DIGITS
    bands = [F.concat(F.lit(f"{i}:"), F.substring("fingerprint", 1 + i * size, size)) for i in range(BANDS)]
    return texts.select("key", "fingerprint", F.explode(F.array(*bands)).alias("band"))


def similar_texts(queries: DataFrame, docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of `queries`, the different texts of `docs` that have a similarity of 0.8 or more.

    One row (query_id, id, similarity) for each such text, named by the least id it has in `docs`, so
    copies don't multiply the result. Texts without words are similar to each other.
    """

    def texts(df: DataFrame) -> DataFrame:
        value = F.coalesce(df[f"`{text}`"].cast("string"), F.lit(""))
        return df.select(df[f"`{id}`"].alias("id"), value.alias("text"), digest(value).alias("key"))

    def different(df: DataFrame) -> DataFrame:
        one = df.groupBy("key").agg(F.min("id").alias("id"), F.first("text").alias("text"))
        return stored(one.withColumn("fingerprint", fingerprint(F.col("text"))))

    asked = texts(queries)
    a, b = different(asked), different(texts(docs))
    left, right = (_banded(x).select("band", F.col("key").alias(f"{n}_key"), F.col("fingerprint").alias(n))
                   for x, n in ((a, "a"), (b, "b")))
    met = left.join(right, "band").select("a_key", "b_key", "a", "b").distinct()
    near = met.withColumn("likeness", likeness(F.col("a"), F.col("b"))).where(F.col("likeness") >= LEAST_LIKENESS)
    sides = near.select("a_key", "b_key").join(
        a.select(F.col("key").alias("a_key"), F.col("text").alias("a_text")), "a_key").join(
        b.select(F.col("key").alias("b_key"), F.col("text").alias("b_text"), "id"), "b_key")
    found = sides.select("a_key", "id", _similarity("a_text", "b_text").alias("similarity")).where(
        F.col("similarity") >= SIMILARITY)
    return asked.select(F.col("id").alias("query_id"), F.col("key").alias("a_key")).join(found, "a_key").drop("a_key")
