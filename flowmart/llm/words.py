"""Words and word runs of many texts at once, as 64-bit hashes in numpy arrays.

The functions run inside Spark tasks on Arrow string columns. They work on the UTF-8 bytes of
a slice of texts, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_random = np.random.default_rng(20_011)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_RUN_FACTOR = np.uint64(0xD6E8FEB86659FD93)

FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32

BETWEEN_SPACES = np.ones(256, dtype=bool)
BETWEEN_SPACES[[9, 10, 11, 12, 13, 32]] = False

LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
LETTERS_AND_DIGITS[48:58] = LETTERS_AND_DIGITS[65:91] = LETTERS_AND_DIGITS[97:123] = True
LETTERS_AND_DIGITS[128:] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(factor: np.uint64, count: int) -> np.ndarray:
    out = np.full(max(count, 1), factor, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of `texts` that hold about `size` bytes each, a longer text alone."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(lengths, dtype=np.int64) // size
    cuts = np.flatnonzero(np.diff(group)) + 1
    edges = [0, *cuts.tolist(), len(lengths)]
    return ((a, b) for a, b in zip(edges, edges[1:]) if b > a)


def hashed_words(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of `texts`, A-Z in lower case, and where each text's words begin.

    A word is a longest run of bytes marked in `word_bytes`. Text i has the words from
    bounds[i] up to bounds[i + 1]; a null text has none.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:][:len(texts) + 1]
    if len(texts) == 0 or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    kept = np.flatnonzero(inside)
    first = np.searchsorted(kept, starts)
    lengths = np.diff(np.append(first, len(kept)))
    place = np.arange(len(kept)) - np.repeat(first, lengths)
    values = _BYTE_VALUES[FOLDED[data[kept]]] * powers(_FACTOR, int(lengths.max()))[place]
    return mixed(np.add.reduceat(values, first)), np.searchsorted(starts, offsets)


def word_runs(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the `length` words from each word on, and whether that many are left in its
    text. Where fewer are left, the hash is of those."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    here = np.arange(len(words))
    out = np.zeros(len(words), np.uint64)
    factors = powers(_RUN_FACTOR, length)
    for ahead in range(min(length, len(words))):
        out[:len(words) - ahead] += np.where((here + ahead < ends)[:len(words) - ahead],
                                             words[ahead:] * factors[ahead], np.uint64(0))
    return mixed(out), here + length <= ends


def owners(bounds: np.ndarray) -> np.ndarray:
    """For each word, the position of its text."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
