"""Deduplication by overlapping windows of lines and sentences.

Every three consecutive lines of every document form a window, and so do three consecutive
sentences, wherever their lines begin and end. Of the windows that are equal, the first in the
corpus stays, by document id and place; the later ones are removed. Windows overlap, so a longer
repeated passage is a run of repeated windows that are merged and removed together, while single
common lines, such as a salutation, stay.

One or two sentences are a window of their own if they are as long as a passage. Three short
sentences are none, as they are often equal by chance; three short lines are.

Lines and sentences are compared without white space at their ends. Blank lines don't count as
lines: windows look past them, and they go with the repeated lines around them. A sentence ends at
its closing mark or with its line.

Defined results: texts without a window stay as they are, and so do null and empty texts. Where a
text repeats itself, the first window stays. Rows that are equal in all columns are one document and
get the same text. Rows of equal ids are ordered by a hash of their columns; null ids come first. A
text of repeated lines only becomes empty; its row stays. An empty table gives an empty result.
Columns named `n_lines` or `n_removed` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.components import stored
from flowmart.llm.rows import digest, packed, unpacked

WINDOW = 3
# In characters, as not all languages put spaces between words: about ten and fifty English words.
LEAST_WINDOW = 60
PASSAGE = 250
SENTENCE_END = r"[.!?…][\"'”’»)\]]?(?=[\x20\t]+[^\x20\x09-\x0D])|[。！？](?=[^\x20\x09-\x0D])"
_SPACE = " \t\n\x0b\f\r"


def _pieces(text: Column) -> Column:
    """The sentences of a text in order, with the number of their line.

    A line holds no line break, so breaks can mark where its sentences end."""
    return F.flatten(F.transform(F.split(text, "\n"), lambda line, n: F.transform(
        F.split(F.regexp_replace(line, SENTENCE_END, "$0\n"), "\n"), lambda piece, i: F.struct(
            n.alias("line"), (i == 0).alias("begins"), piece.alias("text")))))


def _units(array: Column, unit) -> Column:
    """The units of an array, without those that are blank."""
    return F.filter(F.transform(array, unit), lambda x: x["text"] != "")


def _windows(rows: DataFrame) -> DataFrame:
    """The windows (hash, id, key, start, end) of all texts; places count pieces from 0."""
    split_up = rows.withColumn("pieces", _pieces(F.col("text"))).select("id", "key", "text", "pieces", F.filter(F.transform(
        "pieces", lambda x, i: F.when(x["begins"], i)), lambda i: i.isNotNull()).alias("begins"))
    units = split_up.select(
        "id", "key",
        _units(F.split("text", "\n"), lambda line, n: F.struct(
            F.get("begins", n).alias("start"),
            (F.coalesce(F.get("begins", n + 1), F.size("pieces")) - 1).alias("end"),
            F.btrim(line, F.lit(_SPACE)).alias("text"))).alias("lines"),
        _units(F.col("pieces"), lambda x, i: F.struct(
            i.alias("start"), F.btrim(x["text"], F.lit(_SPACE)).alias("text"), F.length(x["text"]).alias("size"),
            (x["begins"] & F.coalesce(F.get("pieces", i + 1)["begins"], F.lit(True))).alias("whole")))
        .alias("sentences"))

    def of_lines(x: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(x["text"], *[F.get("lines", i + n)["text"] for n in range(1, WINDOW)]).alias("hash"),
                        x["start"].alias("start"), F.get("lines", i + WINDOW - 1)["end"].alias("end"))

    def of_sentences(x: Column, i: Column) -> Column:
        second, third = F.get("sentences", i + 1), F.get("sentences", i + 2)
        two = x["size"] + second["size"]
        window = [F.struct(F.xxhash64(*[y["text"] for y in some]).alias("hash"), x["start"].alias("start"),
                           some[-1]["start"].alias("end")) for some in ([x], [x, second], [x, second, third])]
        # Three sentences that are whole lines are a window of lines already.
        return F.when(x["size"] >= PASSAGE, window[0]).when(two >= PASSAGE, window[1]).when(
            (two + third["size"] >= LEAST_WINDOW) & ~(x["whole"] & second["whole"] & third["whole"]), window[2])

    windows = F.concat(
        F.transform(F.slice("lines", 1, F.greatest(F.size("lines") - WINDOW + 1, F.lit(0))), of_lines),
        F.filter(F.transform("sentences", of_sentences), lambda x: x.isNotNull()))
    return units.select("id", "key", F.explode(windows).alias("window")).select("window.*", "id", "key")


def repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The packed rows of `docs` with their `text`, and `spans`, the first and last
    places, from 0, of pieces that belong to later windows. Null where there are none."""
    rows = packed(docs, text=docs[f"`{text}`"].cast("string"), id=docs[f"`{id}`"],
                  key=digest(*[docs[f"`{name}`"] for name in docs.columns]))
    windows = stored(_windows(rows.select("id", "key", "text")))
    # Most windows are found once. Only the others are compared by place.
    often = windows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    repeated = stored(windows.join(often, "hash"))
    place = F.struct("id", "key", "start", "end")
    first = repeated.groupBy("hash").agg(F.min(place).alias("first"))
    later = repeated.join(first, "hash").where(place != F.col("first"))
    # What the first window of the same text holds too isn't removed by the later one.
    begin = F.when((F.col("key") == F.col("first.key")) & (F.col("start") <= F.col("first.end")),
                   F.col("first.end") + 1).otherwise(F.col("start"))
    covered = later.groupBy("key").agg(F.sort_array(F.collect_set(F.struct(begin.alias("a"), F.col("end").alias("b"))))
                                       .alias("covered"))
    merged = F.aggregate("covered", F.array().cast("array<struct<a:int,b:int>>"), lambda spans, x: F.when(
        (F.size(spans) > 0) & (x["a"] <= F.element_at(spans, -1)["b"] + 1),
        F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(F.struct(
            F.element_at(spans, -1)["a"].alias("a"), F.greatest(F.element_at(spans, -1)["b"], x["b"]).alias("b")))))
        .otherwise(F.concat(spans, F.array(x))))
    return rows.join(covered.select("key", merged.alias("spans")), "key", "left")


def without_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with later windows removed from the text, `n_lines` before and `n_removed`, the
    number of lines that went, in whole or in part."""
    found = repeated_lines(docs, id, text).select(
        "row", "text", "spans", _pieces(F.when(F.col("spans").isNotNull(), F.col("text"))).alias("pieces"))
    # What is left lies before, between and after the spans, which are in order.
    left = F.flatten(F.transform(F.sequence(F.lit(0), F.size("spans")), lambda i: F.slice(
        "pieces", F.coalesce(F.get("spans", i - 1)["b"] + 2, F.lit(1)),
        F.coalesce(F.get("spans", i)["a"], F.size("pieces")) - F.coalesce(F.get("spans", i - 1)["b"] + 1, F.lit(0)))))
    lines_of = F.transform("spans", lambda x: F.sequence(
        F.get("pieces", x["a"])["line"], F.get("pieces", x["b"])["line"]))
    cut = found.select("row", "text", left.alias("left"), F.size(F.array_distinct(F.flatten(lines_of))).alias("n"))
    joined = F.array_join(F.transform("left", lambda x, i: F.when(
        F.get("left", i - 1)["line"] != x["line"], F.concat(F.lit("\n"), x["text"])).otherwise(x["text"])), "")
    result = cut.select(
        "row", F.coalesce(joined, "text").alias(text),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("left").isNull(), 0).otherwise(F.col("n")).cast("long").alias("n_removed"))
    return unpacked(result, text, "n_lines", "n_removed")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeated_lines(docs)
