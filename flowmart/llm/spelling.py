"""Groups of spelling variants: words of a corpus that differ from a commoner word by one edit.

A pair of near words is found without comparing all words. The longer word of a pair (of equally
long ones the first in code-point order) is cut into two disjoint chunks, its halves. The other
word gives its grams at every place where such a chunk can stand, which is shifted by one at most.
One edit leaves one of the chunks whole, so near words always meet. As a half alone is shared by
very many words (all those that end in "ation"), the half with the edit is cut once more by the
same rule, and what the edit leaves whole of it belongs to the key too. Words that meet are then
compared.

Defined results: words are runs of Latin letters; only A-Z are put in lower case. Null and empty
texts have no words, null words are left out, and repeated rows count as often as they occur. An
empty table gives an empty result. Other columns, whatever their names, play no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmart.llm.components import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 5
LEAST_COUNT = 3
# A word is a variant of a near word that occurs this many times as often.
COMMONER = 2


def words_of(text: Column) -> Column:
    """All runs of letters in `text`, in lower case, as an array; of a null text, null."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit(LETTERS), F.lit(0))


def _keys(word: Column, length: Column) -> list[Column]:
    """What an edit in the first, second, third or last quarter of a word of `length` leaves whole.

    `word` is that word itself or one that could be near it. The length and the quarter belong to
    the key, so equal keys stand at places that are shifted by one at most."""
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    return [F.concat_ws("-", length, F.lit(quarter), F.left(word, begin.cast("int")),
                        F.right(word, (length - end).cast("int")))
            for quarter, (begin, end) in enumerate(zip(cuts, cuts[1:]))]


def near_words(counted: DataFrame) -> DataFrame:
    """For each pair of near words of `counted` (word, n), two rows (word, near, near_n)."""
    length = F.length("word")
    chunks = counted.select(F.explode(F.array(*_keys(F.col("word"), length))).alias("key"),
                            F.col("word").alias("a"), F.col("n").alias("a_n"))
    grams = counted.select(F.explode(F.array(*_keys(F.col("word"), length), *_keys(F.col("word"), length + 1)))
                           .alias("key"), F.col("word").alias("b"), F.col("n").alias("b_n"))
    met = chunks.join(grams, "key").where(
        ((F.length("a") > F.length("b")) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1))
    # Words with equal letters side by side can meet in two quarters.
    pairs = met.select("a", "a_n", "b", "b_n").distinct()
    return pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for each row of `forms` (word, form), the root being the end of its forms.

    Each turn doubles the steps taken. Counts at least double with each form, so few turns do."""
    found = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(found.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moving")))
        found = moved.drop("moving")
        if moved.where("moving").isEmpty():
            return found


def spelling_variants(words: DataFrame, word: str = "word") -> DataFrame:
    """One row for each frequent word of `words`, which has a row for each occurrence.

    `form` is the commonest near word if it is at least twice as common, `root` the last word on
    the way from form to form (the word itself if it has none). `n` and `form_n` are their counts,
    `n_near` is the number of near words.
    """
    given = words.select(words[f"`{word}`"].alias("word"))
    counted = stored(given.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
                     .where(F.col("n") >= LEAST_COUNT))
    best = near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    common = -F.col("best.rank") >= COMMONER * F.col("n")
    formed = stored(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.rank")).alias("form_n")))
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """The spelling variants among all words of `docs`."""
    return spelling_variants(docs.select(F.explode(words_of(docs[f"`{text}`"].cast("string"))).alias("word")))
