"""Language model scoring over all segmentations of a text into subwords.

The pieces are those of an existing tokenizer's vocabulary. Each has a form that ends a word and one
that doesn't. A word can be put together from pieces in many ways; its probability is the sum over
all of them, worked out from left to right in log space:

    forward(j) = log sum of exp(forward(i) + log p(word[i:j])) over the pieces between i and j

Pieces that begin a word and pieces inside one have probabilities of their own, each adding up to
one, so the words' probabilities do too. Single bytes are pieces, so no word is impossible.

Every word of the training texts is one more piece, which spells it whole. Its probability is its
count less a discount, over all counts; the discounts are what the spelled segmentations share. So the
table of words grows with the corpus, and stays distributed.

Pieces and words have probabilities of their own in each of the languages that the training texts are
marked with. A text's probability in a language is the product of those of its words and of its end,
which stands where a word could begin; its score is that of all languages together, weighted by their
shares of the training texts. No mark is needed on the text that is scored.

The vocabulary's own order, in which the n-th piece has weight 1/n, gives the pieces' first
probabilities. They are then fitted to the distinct training words of the language by expectation
maximisation: each word is spread over its segmentations by their probability and summed up by piece.

The table of words also gives the baseline, a smoothed unigram model of whole words.

Words are runs of characters other than ASCII white space, A-Z in lower case. Words are told apart
by a 64-bit hash where texts are joined to their scores.

Defined results: a null text is an empty one and consists of its end. Repeated rows are scored and
learned from like any others. Rows with a null id are scored, but not learned from. A null language
is one of the remaining languages, which share one distribution. An empty table gives an empty result.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.components import stored
from flowmart.llm.rows import packed, unpacked
from flowmart.llm.words import BETWEEN_SPACES, hashed_words, owners, slices

TOKENIZER_FILE = "byte_bpe_multi_50k.tiktoken"
ROUNDS = 3
# Languages with a distribution of their own, the most frequent ones first; all others share one.
LANGUAGES = 8
# Every executor holds a table of the scores of so many words, the most frequent ones, so that these
# needn't be shuffled. All other words are looked up by a shuffle.
FREQUENT_WORDS = 50_000
BYTES_IN_PORTION = 1 << 17
BYTES_AT_ONCE = 4 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
LN_10 = float(np.log(10.0))


def vocabulary(file: str) -> list[bytes]:
    """The pieces of a file of byte-pair ranks in its order, in lower case, and all single bytes."""
    with open(file, "rb") as f:
        pieces = [base64.b64decode(line.split()[0]).strip(b" ").lower() for line in f if line.strip()]
    spaces = {9, 10, 11, 12, 13, 32}
    return list(dict.fromkeys([p for p in pieces if p and not spaces & set(p)] + [bytes([b]) for b in range(256)]))


def first_scores(pieces: list[bytes], languages: int) -> tuple[list[tuple[bytes, bool]], np.ndarray]:
    """Pieces, each as one that ends a word and as one that doesn't, with first log probabilities by
    the vocabulary's order, for the begin and the inside of words in each language."""
    both = [(p, end) for p in pieces for end in (False, True)]
    by_order = 1.0 / np.arange(1, len(both) + 1)
    return both, np.tile(np.log(by_order / by_order.sum())[None, :, None], (2, 1, languages))


class Lattice:
    """Segments words of equal length together, by numpy operations over all of them."""

    def __init__(self, pieces: list[tuple[bytes, bool]]):
        keys = np.array([self._hash(p) * 2 + end for p, end in pieces], dtype=np.uint64)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]
        # Most substrings are no pieces; their keys' high bits tell so without a search.
        self.possible = np.zeros(1 << 21, bool)
        self.possible[self.keys >> np.uint64(43)] = True
        self.size, self.longest = len(pieces), max(len(p) for p, _ in pieces)

    @staticmethod
    def _hash(piece: bytes) -> int:
        h = 0
        for b in piece:
            h = (h * int(FACTOR) + b + 1) % 2**63
        return h

    def arcs(self, words: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each begin and end: which of the words (rows of bytes) have a piece there, and its number."""
        length, found = words.shape[1], []
        for i in range(length):
            h = np.zeros(len(words), np.uint64)
            for j in range(i + 1, min(length, i + self.longest) + 1):
                h = (h * FACTOR + words[:, j - 1] + np.uint64(1)) & np.uint64(2**63 - 1)
                key = h * np.uint64(2) + np.uint64(j == length)
                rows = np.flatnonzero(self.possible[key >> np.uint64(43)])
                at = np.minimum(np.searchsorted(self.keys, key[rows]), self.size - 1)
                same = self.keys[at] == key[rows]
                if same.any():
                    found.append((i, j, rows[same], self.order[at[same]]))
        return found

    def forward(self, words: np.ndarray, arcs: list, scores: np.ndarray) -> np.ndarray:
        """Log probabilities of all beginnings of the words, by word, end and language; the last end is
        that of the whole word. `scores` has the pieces' log probabilities by place (begin of a word or
        inside), piece and language."""
        total = np.full((len(words), words.shape[1] + 1, scores.shape[2]), -np.inf)
        total[:, 0] = 0.0
        for i, j, rows, piece in arcs:
            total[rows, j] = np.logaddexp(total[rows, j], total[rows, i] + scores[int(i > 0)][piece])
        return total

    def expect(self, words: np.ndarray, scores: np.ndarray, total: np.ndarray) -> None:
        """Adds to `total` how often the pieces are expected at the begin of words and inside. Both
        arrays are of one language."""
        arcs = self.arcs(words)
        ahead = self.forward(words, arcs, scores)[:, :, 0]
        back = np.full(ahead.shape, -np.inf)
        back[:, -1] = 0.0
        for i, j, rows, piece in reversed(arcs):
            rest = scores[int(i > 0), piece, 0] + back[rows, j]
            back[rows, i] = np.logaddexp(back[rows, i], rest)
            np.add.at(total[int(i > 0)], piece, np.exp(ahead[rows, i] + rest - ahead[rows, -1]))


def same_lengths(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of equal length, and their bytes, in portions of bounded size."""
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:][:len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)
    lengths = np.diff(offsets)
    order = np.argsort(lengths, kind="stable")
    for length in np.unique(lengths):
        places = order[np.searchsorted(lengths[order], length):np.searchsorted(lengths[order], length, "right")]
        step = max(1, BYTES_IN_PORTION // int(length))
        for a in range(0, len(places), step):
            part = places[a:a + step]
            yield part, data[offsets[part][:, None] + np.arange(length)].astype(np.uint64)


def larger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of more bytes, which hold more words of equal length."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= BYTES_AT_ONCE:
            yield pa.concat_batches(held)
            held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def fit(table: DataFrame, lattice: Lattice, scores: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Log probabilities of the pieces, from a first guess. `table` has the training words and their
    `counts` in each language; a word counts once in each language that has it."""
    context = table.sparkSession.sparkContext
    for _ in range(rounds):
        sent = context.broadcast(cloudpickle.dumps((lattice, scores)))

        def expect(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            lattice, scores = cloudpickle.loads(sent.value)
            total = np.zeros((scores.shape[2], *scores.shape[:2]))
            for batch in larger(batches):
                for language, counts in enumerate(by_language(batch.column("counts"), scores.shape[2])):
                    words = batch.column("word").filter(pa.array(counts > 0))
                    for _, same in same_lengths(words):
                        lattice.expect(same, scores[:, :, language:language + 1], total[language])
            total = np.moveaxis(total, 0, 2)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.reshape(-1)[at])], ["piece", "n"])

        # One number for each piece and language comes back, whatever the size of the corpus.
        found = table.select("word", "counts").mapInArrow(expect, "piece long, n double").groupBy("piece").agg(
            F.sum("n").alias("n")).toPandas()
        counts = np.full(scores.size, 0.001)
        counts[found["piece"].to_numpy(int)] += found["n"].to_numpy(float)
        counts = counts.reshape(scores.shape)
        scores = np.log(counts / counts.sum(axis=1, keepdims=True))
    return scores


def by_language(counts: pa.Array, languages: int) -> np.ndarray:
    """A column of arrays with one number for each language, as one row for each language."""
    return counts.flatten().to_numpy(zero_copy_only=False).reshape(-1, languages).T


def _scored(table: DataFrame, lattice: Lattice, scores: np.ndarray, words: np.ndarray,
            left: np.ndarray, discount: np.ndarray) -> DataFrame:
    """`table` with each word's log10 probability in each language, in columns p0, p1 and so on. The
    languages have `words` training words. `discount` is what each different word leaves to spelled
    words, `left` the sum of that."""
    sent = table.sparkSession.sparkContext.broadcast(cloudpickle.dumps((lattice, scores)))
    spelled = np.log((left + 1) / (words + 1))
    names = [f"p{k}" for k in range(len(words))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, scores = cloudpickle.loads(sent.value)
        for batch in larger(batches):
            found = np.zeros((batch.num_rows, len(words)))
            for places, same in same_lengths(batch.column("word")):
                found[places] = lattice.forward(same, lattice.arcs(same), scores)[:, -1]
            counts = by_language(batch.column("counts"), len(words)).T
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(counts - discount, 0) / (words + 1))
            found = np.logaddexp(whole, found + spelled) / LN_10
            hashes, _ = hashed_words(batch.column("word"), BETWEEN_SPACES)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), batch.column("count"),
                                              *map(pa.array, found.T.copy())], ["hash", "count", *names])

    return table.select("word", "count", "counts").mapInArrow(
        score, ", ".join(["hash long", "count long", *[f"{name} double" for name in names]]))


def _summed(texts: DataFrame, frequent: pa.Table) -> DataFrame:
    """For each row of `texts` (key, text), the number of `frequent` words in it and the sums of their
    values, and the hashes of all its other words (`rare`)."""
    names = frequent.column_names[1:]
    frequent = frequent.sort_by("hash")
    sent = texts.sparkSession.sparkContext.broadcast(
        (frequent["hash"].to_numpy(), [frequent[name].to_numpy() for name in names]))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = sent.value
        for batch in batches:
            for a, b in slices(batch.column("text")):
                part = batch.slice(a, b - a)
                words, bounds = hashed_words(part.column("text"), BETWEEN_SPACES)
                words, text = words.view(np.int64), owners(bounds)
                at = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
                hit = known[at] == words if len(known) else np.zeros(len(words), bool)
                at, inside = at[hit], text[hit]
                sums = [np.bincount(inside, v[at], b - a).astype(float) for v in values]
                rare = np.append(0, np.cumsum(np.bincount(text[~hit], minlength=b - a)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(np.bincount(inside, minlength=b - a).astype(float)), *map(pa.array, sums),
                     pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(words[~hit]))],
                    ["key", "n", *names, "rare"])

    return texts.mapInArrow(add_up, ", ".join(["key long", "n double", *[f"{c} double" for c in names], "rare array<long>"]))


def score_texts(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text",
                language: str | None = None) -> DataFrame:
    """`docs` with scores by a model of those whose crc32(id) mod 5 isn't 1 (see `document_scores`).
    `language` names the column that marks the language of the training texts, if there is one."""
    lower = F.translate(F.coalesce(docs[f"`{text}`"].cast("string"), F.lit("")),
                        "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    held_out = F.coalesce(F.crc32(docs[f"`{id}`"].cast("string")) % 5 == 1, F.lit(True))
    mark = docs[f"`{language}`"].cast("string") if language else F.lit(None).cast("string")
    marks = docs.where(~held_out).groupBy(mark.alias("mark")).count()
    frequent = marks.where("mark is not null").orderBy(F.desc("count"), "mark").limit(LANGUAGES).collect()
    texts = marks.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    texts_in = [r["count"] for r in frequent]
    if not frequent or sum(texts_in) < texts:
        texts_in.append(texts - sum(texts_in))
    place = F.lit(len(texts_in) - 1)
    for k, r in enumerate(frequent):
        place = F.when(mark == r["mark"], k).otherwise(place)

    rows = packed(docs, held_out=held_out, key=F.xxhash64(*[docs[f"`{c}`"].cast("string") for c in docs.columns]),
                  language=F.when(~held_out, place),
                  words=F.filter(F.split(lower, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
    words = rows.select("key", "language", F.explode("words").alias("word"))
    counts = [F.count_if(F.col("language") == k) for k in range(len(texts_in))]
    table = stored(words.groupBy("word").agg(F.array(*counts).alias("counts"))
                   .withColumn("count", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b))
                   # Words take much work for their size, so they are spread by number, not by bytes.
                   .repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word"))
    learned = table.where("count > 0")
    measures = [F.coalesce(f(F.col("counts")[k]), F.lit(0)) for f in (
        F.sum, lambda c: F.count_if(c > 0), lambda c: F.count_if(c == 1), lambda c: F.count_if(c == 2))
        for k in range(len(texts_in))]
    seen = learned.agg(F.count("*"), *measures).first()
    words_in, kinds_in, once, twice = np.array(seen[1:], float).reshape(4, -1)
    n, kinds = int(words_in.sum()) + texts, seen[0] + (texts > 0)
    # Ney's estimate of the discount, from how many words were seen once and twice.
    discount = (once + 0.5) / (once + 2 * twice + 1)
    pieces, guess = first_scores(vocabulary(tokenizer), len(texts_in))
    lattice = Lattice(pieces)
    known = stored(_scored(table, lattice, fit(learned, lattice, guess), words_in,
                           discount * kinds_in, discount))

    def base(count):
        return F.log10((count + 0.5) / F.lit(n + 0.5 * (kinds + 1)))

    scores = [f"p{k}" for k in range(len(texts_in))]
    names = ["n", "known", "base", *scores]
    known = known.select("hash", "count", (F.col("count") > 0).cast("double").alias("known"),
                         base(F.col("count")).alias("base"), *scores)
    frequent = known.orderBy(F.desc("count"), "hash").limit(FREQUENT_WORDS).drop("count").toArrow()
    summed = stored(_summed(rows.select("key", F.col("row").getField(text).cast("string").alias("text")), frequent))
    rare = summed.select("key", F.explode("rare").alias("hash")).join(known, "hash").groupBy("key").agg(
        F.lit(0).alias("copies"), F.count("*").cast("double").alias("n"), *[F.sum(c).alias(c) for c in names[1:]])
    # Rows that are equal in all columns share a key, and so the sums of all of them.
    sums = summed.select("key", F.lit(1).alias("copies"), *names).unionAll(rare).groupBy("key").agg(
        F.sum("copies").alias("copies"), *[F.sum(c).alias(c) for c in names]).select(
        "key", *[(F.col(c) / F.col("copies")).alias(c) for c in names])

    # A text ends where a word could begin, so each word's probability has the factor of no end before it.
    share = np.array([(t + 0.5) / (texts + 0.5 * len(texts_in)) for t in texts_in])
    end = (np.array(texts_in) + 0.5) / (np.array(texts_in) + words_in + 1)
    whole = [F.col(p) + F.col("n") * float(np.log10(1 - e)) + float(np.log10(s * e)) for p, s, e in zip(scores, share, end)]
    best = F.array_max(F.array(*whole))
    score = best + F.log10(sum((F.pow(F.lit(10.0), w - best) for w in whole), F.lit(0.0)))
    result = rows.drop("words", "language").join(sums, "key").select(
        "row", "held_out", (F.col("n") + 1).cast("long").alias("n_tokens"),
        (F.col("known") + F.lit(int(texts > 0))).cast("long").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + base(F.lit(texts))).alias("base_score"), score.alias("score"))
    return unpacked(result, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_scores(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """log10 probabilities of all documents by the subword lattice (`score`) and by a smoothed
    unigram model of words (`base_score`). `held_out` documents weren't learned from."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return score_texts(docs, file, language="lang").drop("text", "lang")
