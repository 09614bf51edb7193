"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

Components become whole numbers, `floor(SCALE * x)`. Vectors are cut into equal parts, and every
part has a codebook that starts with the parts of the vectors of least id and is refined in a few
rounds: all vectors are assigned, then each entry becomes the mean of what was assigned to it.

A part isn't compared with all entries of its codebook. Space is divided into a coarse grid. For a
grid cell, an entry whose least distance to the cell is greater than another entry's greatest
distance can't be the nearest one anywhere in the cell. The entries that are left are kept with
the cell, and parts that fall into it are compared with those only. The results are exact.

Each round reads the vectors once; only sums for each entry leave the tasks. Tasks hold the
codebooks and a bounded number of cells, the driver only codebooks.

Defined results: vectors that are null or hold null, NaN or infinite components are left out.
Those whose length has no equal parts, or isn't that of the first vector that has them, get null
for code and error. Components are held to a limit (for 64 of them 2^27) so that errors fit into
64 bits. Ties go to the entry of lower index. Repeated rows each count. An empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowmart.llm.components import stored
from flowmart.llm.rows import packed, unpacked

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Side of a grid cell, as a power of two of the whole-number components.
CELL_BITS = 6
# Cells that a task remembers for one part, and distances that it works out at once.
CELLS = 1 << 15
DISTANCES = 1 << 16
# Labels whose sums are sent to all tasks.
FREQUENT_LABELS = 10_000


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    """The components as 64-bit whole numbers."""
    limit = 2 ** (int(62 - np.ceil(np.log2(max(1, vectors.shape[1])))) // 2 - 1)
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -limit, limit - 1).astype(np.int64)


class Codebook:
    """The entries for one part of the vectors, and what is known about grid cells."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.cells: dict[bytes, np.ndarray] = {}

    def candidates(self, cells: np.ndarray) -> list[np.ndarray]:
        """For each cell, all entries that can be the nearest one to a point in it, in order."""
        found = []
        for start in range(0, len(cells), step := max(1, DISTANCES // len(self.entries))):
            low = (cells[start:start + step] << CELL_BITS)[:, None]
            high = low + ((1 << CELL_BITS) - 1)
            below, above = low - self.entries, self.entries - high
            least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
            # An entry's greatest distance is that to the farther side in each component.
            most = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
            found += [np.flatnonzero(row).astype(np.int16) for row in least <= most.min(axis=1, keepdims=True)]
        return found

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of the nearest entry to each of `parts`, and the squared distance."""
        cells, cell = np.unique(parts >> CELL_BITS, axis=0, return_inverse=True)
        names = [row.tobytes() for row in cells]
        if len(self.cells) + len(names) > CELLS:
            self.cells.clear()
        new = [i for i, name in enumerate(names) if name not in self.cells]
        if new:
            self.cells.update(zip([names[i] for i in new], self.candidates(cells[new])))
        known = [self.cells[name] for name in names]
        choices = [known[i] for i in cell.reshape(-1)]
        sizes = np.array([len(c) for c in choices])
        index, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        group = np.cumsum(sizes) // DISTANCES
        for a, b in zip(edges := [0, *(np.flatnonzero(np.diff(group)) + 1), len(parts)], edges[1:]):
            entry, begins = np.concatenate(choices[a:b]), np.cumsum(sizes[a:b]) - sizes[a:b]
            far = ((np.repeat(parts[a:b], sizes[a:b], axis=0) - self.entries[entry]) ** 2).sum(axis=1)
            error[a:b] = np.minimum.reduceat(far, begins)
            hits = np.flatnonzero(far == np.repeat(error[a:b], sizes[a:b]))
            index[a:b] = entry[hits[np.searchsorted(hits, begins)]]
        return index, error


def _usable(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of `batch` have `size` components, and those vectors as whole numbers."""
    fits = pc.equal(pc.list_value_length(batch.column("vector")), size)
    vectors = batch.column("vector").filter(fits).flatten().to_numpy(zero_copy_only=False)
    return fits.to_numpy(zero_copy_only=False).astype(bool), whole_numbers(vectors.reshape(-1, size))


def _refined(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """`books` (part, entry, component) with each entry replaced by the mean of what is nearest to it."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Codebook(book) for book in books]
        # The last column counts the vectors.
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            _, numbers = _usable(batch, parts * width)
            for k, book in enumerate(found):
                own = numbers[:, k * width:(k + 1) * width]
                if len(own):
                    np.add.at(sums[k], book.nearest(own)[0], np.pad(own, ((0, 0), (0, 1)), constant_values=1))
        used = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.reshape(-1)[used])], ["place", "total"])

    found = vectors.mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    sums[found["place"].to_numpy()] = found["total"].to_numpy()
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[:, :, -1:]
    return np.where(counts > 0, sums[:, :, :-1] // np.maximum(counts, 1), books)


def _finite(vector: Column) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))


def encode_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """`vectors` with `code`, two hexadecimal digits for each part, and `error`, the squared distance
    to what the code stands for; and the codebooks (part, entry, component).

    The table is read in every round, so it should be a stored one.
    """
    kept = vectors.where(_finite(vectors[f"`{vector}`"]))
    only = kept.select(kept[f"`{vector}`"].alias("vector"))
    divisible = kept.select(kept[f"`{id}`"].alias("id"), kept[f"`{vector}`"].alias("vector")).where(
        (F.size("vector") > 0) & (F.size("vector") % PARTS == 0))
    first = [r["vector"] for r in divisible.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).collect()]
    size = len(first[0]) if first else 0
    start = whole_numbers(np.array([v for v in first if len(v) == size], float).reshape(len(first) and -1, size))
    books = start.reshape(len(start), PARTS, size // PARTS).swapaxes(0, 1)
    for _ in range(ROUNDS if size else 0):
        books = _refined(only, books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Codebook(book) for book in books]
        for batch in batches:
            fits, numbers = _usable(batch, size) if size else (np.zeros(batch.num_rows, bool), np.zeros((0, 0), np.int64))
            codes, errors = np.zeros(batch.num_rows, object), np.zeros(batch.num_rows, np.int64)
            if len(numbers):
                width = size // PARTS
                index, error = zip(*[book.nearest(numbers[:, k * width:(k + 1) * width]) for k, book in enumerate(found)])
                codes[fits] = [bytes(row).hex() for row in np.stack(index, axis=1).astype(np.uint8)]
                errors[fits] = sum(error)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(codes, pa.string(), mask=~fits),
                                              pa.array(errors, mask=~fits)], ["row", "code", "error"])

    rows = packed(kept, vector=kept[f"`{vector}`"])
    schema = T.StructType([rows.schema["row"], T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    return unpacked(rows.mapInArrow(encode, schema), "code", "error"), books


def with_label_errors(encoded: DataFrame, label: str = "label", error: str = "error") -> DataFrame:
    """`encoded` with `label_error`, the sum of errors over all rows of the same label; nulls are one.

    The sums of the most frequent labels go to all tasks, so that a label with very many rows isn't
    brought together. Rows of other labels are joined to their sums. A sum beyond 64 bits is null.
    """
    rows = packed(encoded, label=F.coalesce(F.concat(F.lit("="), encoded[f"`{label}`"].cast("string")), F.lit("")),
                  error=encoded[f"`{error}`"])
    sums = stored(rows.groupBy("label").agg(F.count("*").alias("n"), F.try_sum("error").alias("label_error")))
    frequent = stored(sums.orderBy(F.desc("n"), "label").limit(FREQUENT_LABELS)).select(
        "label", "label_error", F.lit(True).alias("frequent"))
    marked = rows.drop("error").join(F.broadcast(frequent), "label", "left")
    result = marked.where("frequent").drop("frequent")
    if sums.count() > FREQUENT_LABELS:
        others = marked.where("frequent is null").select("row", "label").join(sums.drop("n"), "label")
        result = result.unionByName(others)
    return unpacked(result, "label_error")


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every embedding, its error, the errors of its label, and a digest of the codebooks."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    encoded, books = encode_vectors(vectors)
    found = with_label_errors(stored(encoded.select("vec_id", "label", "code", "error")))
    numbers = ",".join(map(str, books.reshape(-1).tolist()))
    return found.withColumn("codebooks_sha256", F.sha2(F.lit(numbers), 256)).drop("label")
