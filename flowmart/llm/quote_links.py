"""Conversations from mail-style messages that quote what they answer.

Replies carry the text they answer behind `>` marks, one more for each level of nesting. Each level
of a message is a passage. Replies may quote in part and wrap lines anew, so a passage is compared
by its units: the whole, its sentences, and the sentences of each line (lower case, single spaces).
Their hashes are joined to those of the own texts in the same mailbox. The message that shares most
text with the passage is the one quoted, if that is a third of the passage or more; less can be a
salutation or a signature. The passage with the fewest marks that is found tells which message is
answered; deeper ones stand in where that message is lost.

Units that many messages of a mailbox hold would link each of these to every passage with such a unit.
Messages with the same set of such common units share equally much of them with any passage, so the
passage is compared with each set once; the first message of a set stands for the others unless a
passage also shares rarer units with one of them. No message is left out of the comparison.
Following the answers up to the first message gives the conversation and the depth in it.

Defined results: null and empty texts quote nothing and are never quoted. Of equal messages the
first is the one answered; only earlier messages can be. Repeated rows are linked alike. Messages
that nothing links begin a conversation. Null mailboxes and numbers aren't linked. An empty table
gives an empty result. Columns with the name of a result column are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmart.llm.components import stored
from flowmart.llm.rows import packed, unpacked

MARKS = r"^(?:[ \t]*>)+"
# The line that mail programs put above a quotation.
INTRODUCTION = r"(?i)^(?:on|am|le|el)\b.*(?:wrote|schrieb|a écrit|escribió)\s?:\s*$"
SENTENCE_ENDS = r"(?<=[.!?…。！？]) "
# Units in more messages of a mailbox than this are compared by sets.
COMMON = 8


def _normalised(lines: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(F.array_join(lines, " ")), r"\s+", " "))


def _units(passages: DataFrame) -> DataFrame:
    """`passages` with one row for each different unit of a passage, its `hash` and `size`."""
    by_line = F.flatten(F.transform("lines", lambda line: F.split(_normalised(F.array(line)), SENTENCE_ENDS)))
    units = F.array_distinct(F.concat(F.array("passage"), F.split("passage", SENTENCE_ENDS), by_line))
    kept = [c for c in passages.columns if c != "lines"]
    return passages.where("passage <> ''").select(*kept, F.explode(F.filter(units, lambda x: x != "")).alias("unit")).select(
        *kept, F.xxhash64("unit").alias("hash"), F.length("unit").alias("size"))


def _quoted_messages(quoted: DataFrame, own: DataFrame) -> DataFrame:
    """(box, number, up): the message `up` that each message quotes, of passages (box, number, lines,
    passage), those of `quoted` with their `level`."""
    holders = stored(_units(own).select("box", "hash", "number").distinct())
    counted = holders.groupBy("box", "hash").agg((F.count("*") > COMMON).alias("common"))
    known = holders.withColumnRenamed("number", "up").join(counted, ["box", "hash"])
    sets = known.where("common").groupBy("box", "up").agg(F.sort_array(F.collect_list("hash")).alias("set"))
    firsts = sets.groupBy("box", "set").agg(F.min("up").alias("first"))
    units = stored(_units(quoted.withColumn("length", F.length("passage"))).drop("passage"))
    passage = ["box", "number", "level", "length"]
    common = units.join(firsts.select("box", "first", F.explode("set").alias("hash")), ["box", "hash"]).where(
        "first < number").groupBy(*passage, "first").agg(F.sum("size").alias("common"))
    rare = units.join(known.where("not common"), ["box", "hash"]).where("up < number").groupBy(*passage, "up").agg(
        F.sum("size").alias("rare"))
    both = rare.join(sets.join(firsts, ["box", "set"]).select("box", "up", "first"), ["box", "up"], "left").join(
        common, [*passage, "first"], "left").select(*passage, "up", (F.col("rare") + F.coalesce("common", F.lit(0))).alias("shared"))
    shared = both.unionAll(common.select(*passage, "first", "common"))
    return shared.where(3 * F.col("shared") >= F.col("length")).groupBy("box", "number").agg(
        F.min(F.struct("level", -F.col("shared"), "up")).alias("nearest")).select(
        "box", "number", F.col("nearest.up").alias("up"))


def _followed(links: DataFrame) -> DataFrame:
    """(box, number, first, depth) of links (box, number, up), null `up` for first messages.

    Each round doubles the distance that a link spans, so few rounds reach the first message."""
    state = stored(links.select("box", "number", F.coalesce("up", "number").alias("first"),
                                F.when(F.col("up").isNull(), 0).otherwise(1).alias("depth")))
    while True:
        above = state.select("box", F.col("number").alias("first"), F.col("first").alias("next"),
                             F.col("depth").alias("more"))
        longer = stored(state.join(above, ["box", "first"]).select(
            "box", "number", F.col("next").alias("first"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("more") > 0).alias("moved")))
        state = longer.drop("moved")
        if not longer.where("moved").head(1):
            return state


def linked_conversations(messages: DataFrame, box: str = "conv_id", number: str = "turn",
                         text: str = "text") -> DataFrame:
    """`messages` with their text freed of quotations, `reply_to` (the number of the message that is
    answered), `conversation` (that of its first message) and `depth`.

    Sorting a conversation by depth and number puts every reply behind what it answers.
    """
    marked = F.transform(F.split("text", "\n"), lambda line: F.struct(
        F.regexp_count(F.regexp_extract(line, MARKS, 0), F.lit(">")).alias("level"),
        F.regexp_replace(line, MARKS + " ?", "").alias("line")))
    rows = packed(messages, box=messages[f"`{box}`"], number=messages[f"`{number}`"],
                  text=F.coalesce(messages[f"`{text}`"].cast("string"), F.lit(""))).select(
        "row", "box", "number", F.filter(marked, lambda x: ~x["line"].rlike(INTRODUCTION)).alias("lines"))

    def of_level(level) -> Column:
        return F.transform(F.filter("lines", lambda x: x["level"] == level), lambda x: x["line"])

    own = rows.select("box", "number", of_level(0).alias("lines")).withColumn("passage", _normalised(F.col("lines")))
    levels = F.array_distinct(F.transform("lines", lambda x: x["level"]))
    quoted = rows.select("box", "number", "lines", F.explode(F.filter(levels, lambda n: n > 0)).alias("level"))
    quoted = quoted.select("box", "number", "level", of_level(F.col("level")).alias("lines")).withColumn(
        "passage", _normalised(F.col("lines")))
    nearest = _quoted_messages(quoted, own)
    named = rows.select("box", "number").where("box is not null and number is not null").distinct()
    links = stored(named.join(nearest, ["box", "number"], "left"))
    placed = _followed(links).join(links, ["box", "number"])
    result = rows.join(placed, ["box", "number"], "left").select(
        "row", F.regexp_replace(F.array_join(of_level(0), "\n"), r"\s+$", "").alias(text),
        F.col("up").alias("reply_to"), F.coalesce("first", "number").alias("conversation"),
        F.coalesce("depth", F.lit(0)).alias("depth"))
    return unpacked(result, text, "reply_to", "conversation", "depth")
