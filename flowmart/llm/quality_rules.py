"""Quality rules: a table of thresholds compiled into one projection.

Each rule names a measure of a text and the range that good prose keeps to. `judge` turns the
measures and the table into column expressions, so a whole corpus is judged in one scan
without a shuffle. Words are the longest runs of characters other than ASCII white space.

Stop words are known for some languages only. Where a column `lang` names another one, the text has
no `stop_word_ratio`, and the rule on it doesn't apply. Texts without a language are judged by it.

Defined results: a null text is an empty one and has no words; it fails. Repeated rows are
judged alike, each on its own. An empty table gives an empty result. Columns of the input that
have the name of a result column are replaced.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.llm.rows import packed, unpacked


@dataclass(frozen=True)
class Rule:
    """Good texts have `least` <= measure <= `most`, or no such measure."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")


# Function words that running prose of each language cannot do without.
STOP_WORDS = (
    "the be to of and that have with a in is it for was on are as by from at "  # English
    "le la les de des un une et est que qui dans pour par sur pas avec en au du "  # French
    "der die das und ist von zu den mit sich ein eine nicht auf im dem in für des auch "  # German
    "el los las de y que en un una por con para del se es lo su al no como"  # Spanish
).split()

STOP_WORD_LANGUAGES = ("en", "eng", "fr", "fra", "fre", "de", "deu", "ger", "es", "spa")

# Also as they begin a sentence. Text in capitals does not count as prose.
AS_WRITTEN = sorted({form for word in STOP_WORDS for form in (word, word.capitalize())})

RULES = (
    Rule("n_words", least=50),
    Rule("mean_word_length", least=2, most=12),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.06),
    Rule("repeated_word_ratio", most=0.5),
    Rule("duplicate_line_ratio", most=0.5),
    Rule("bullet_line_ratio", most=0.9),
    Rule("ellipsis_line_ratio", most=0.3),
)

WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """`df`, which has `words`, with the words in a run of three that the text has twice or more.

    Texts whose runs all differ are done after one hash set. For the rest, sorting puts equal
    runs side by side: a run's sort key holds its hash in the high bits and its position in
    just as many low bits as the text needs. Each step is a projection of its own, so that
    Spark computes what the lambda functions refer to once a text.
    """
    kept = [c for c in df.columns if c != "words"]
    runs = df.select(*kept, F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2))).alias("runs"))
    runs = runs.select("*", F.length(F.bin(F.size("runs").cast("long"))).alias("bits"))
    keys = runs.select(*kept, F.when(
        F.size(F.array_distinct("runs")) < F.size("runs"),
        F.sort_array(F.transform("runs", lambda run, i: F.call_function(
            "shiftleft", run, F.col("bits")).bitwiseOR(i.cast("long")))))
        .otherwise(F.array().cast("array<bigint>")).alias("keys"),
        (F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1).alias("mask"))

    def same(x: Column, y: Column) -> Column:
        return F.coalesce(x.bitwiseXOR(y).between(0, F.col("mask")), F.lit(False))

    positions = keys.select(*kept, F.sort_array(F.transform(
        F.filter("keys", lambda x, i: same(x, F.get("keys", i + 1)) | same(x, F.get("keys", i - 1))),
        lambda x: x.bitwiseAND(F.col("mask")))).alias("positions"))
    zero = F.lit(0).cast("long")
    return positions.select(*kept, F.aggregate(
        "positions", F.struct(zero.alias("end"), zero.alias("n")),
        lambda seen, at: F.struct((at + 3).alias("end"),
                                  (seen["n"] + at + 3 - F.greatest(at, seen["end"])).alias("n")),
        lambda seen: seen["n"]).alias("n_repeat_words"))


def _share(part: str, whole: str) -> Column:
    return F.coalesce(F.col(part) / F.nullif(F.col(whole), F.lit(0)), F.lit(0.0))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """The packed rows of `docs` with the counts and ratios that rules can name."""
    texts = packed(docs, text=F.coalesce(docs[f"`{text}`"].cast("string"), F.lit("")))
    split_up = texts.select(
        "row",
        F.filter(F.split("text", WHITE_SPACE + "+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_CHARACTER)).alias("lines"),
        (F.length("text") - F.regexp_count("text", F.lit(WHITE_SPACE))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"))
    counted = _with_repeated_words(split_up.select(
        "row", "words", "word_chars", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.size(F.filter("words", lambda w: w.isin(AS_WRITTEN))).alias("stop_words"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("lines", lambda s: s.rlike(r"^\s*[-*•]"))).alias("bullets"),
        F.size(F.filter("lines", lambda s: s.rlike(r"(\.\.\.|…)\s*$"))).alias("ellipses")))
    language = next((F.col("row").getField(c).cast("string") for c in docs.columns if c.lower() == "lang"), F.lit(None))
    listed = F.coalesce(F.regexp_extract(F.lower(language), "^[a-z]*", 0).isin("", *STOP_WORD_LANGUAGES), F.lit(True))
    table = counted.select(
        "row", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        _share("word_chars", "n_words").alias("mean_word_length"),
        _share("n_symbols", "n_words").alias("symbol_ratio"),
        F.when(listed, _share("stop_words", "n_words")).alias("stop_word_ratio"),
        _share("n_repeat_words", "n_words").alias("repeated_word_ratio"),
        _share("n_dup_lines", "n_lines").alias("duplicate_line_ratio"),
        _share("bullets", "n_lines").alias("bullet_line_ratio"),
        _share("ellipses", "n_lines").alias("ellipsis_line_ratio"))
    # Spark would move a filter on the measures below the projections and work them out again for
    # each mention in it. It doesn't move filters past observed metrics.
    return table.observe(f"measured-{uuid.uuid4().hex}", F.count(F.lit(1)).alias("documents"))


def passes(rules: tuple[Rule, ...] = RULES) -> Column:
    """The table of rules as one condition."""
    condition = F.lit(True)
    for rule in rules:
        condition &= F.coalesce(F.col(rule.measure).between(F.lit(rule.least), F.lit(rule.most)), F.lit(True))
    return condition


def broken_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """The measures of the rules that a text breaks, in the order of the table."""
    return F.filter(F.array(*[
        F.when(~F.col(r.measure).between(F.lit(r.least), F.lit(r.most)), F.lit(r.measure))
        for r in rules]), lambda name: name.isNotNull())


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """`docs` with all measures, `broken` (the measures that are out of range) and `kept`."""
    table = measured(docs, text)
    judged = table.select("*", broken_rules(rules).alias("broken"), passes(rules).alias("kept"))
    return unpacked(judged, *[c for c in judged.columns if c != "row"])


def good_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text: str = "text") -> DataFrame:
    """The rows of `docs` whose text keeps to all rules, with their own columns."""
    return unpacked(measured(docs, text).where(passes(rules)))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, whether it is too short or repetitive (`base_failed`), and the
    verdict of all rules."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & F.col("kept")).alias("kept"), "broken")
