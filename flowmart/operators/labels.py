"""One spelling for labels that differ only in letter case and outer white space.

The usual spelling of a label is its most frequent one in the column, without white space around it;
the first by code point if several are equally frequent. NULL stays NULL, and blank text becomes ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmart.functions.text import strip_ws
from flowmart.operators.joins import broadcast_if_small


def respellings(df: DataFrame, columns: list[str]) -> DataFrame:
    """Every value that isn't spelt as usual: `column_name`, `old`, `new` and the `lines` that have it.

    Values are counted before anything else, so a very common one costs one row in each task."""
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old")) for c in columns])))
    counts = cells.where(F.col("old").isNotNull()).groupBy("column_name", "old").agg(F.count(F.lit(1)).alias("lines"))
    spelt = counts.withColumn("spelling", strip_ws("old")).withColumn("label", F.lower("spelling"))
    # A window holds the spellings of one label.
    label = Window.partitionBy("column_name", "label")
    counted = spelt.withColumn("n", F.sum("lines").over(Window.partitionBy("column_name", "label", "spelling")))
    usual = F.min(F.struct(-F.col("n"), F.col("spelling"))).over(label)["spelling"]
    return counted.withColumn("new", usual).where("old <> new").select("column_name", "old", "new", "lines")


def respelt(df: DataFrame, changes: DataFrame) -> DataFrame:
    """`df` with the `changes` that `respellings` found. Only columns with a change are joined."""
    changed = {r[0] for r in changes.select("column_name").distinct().collect()}
    for name in [c for c in df.columns if c in changed]:
        of_column = changes.where(F.col("column_name") == name).select(F.col("old").alias(name), F.col("new").alias("_new"))
        df = df.join(broadcast_if_small(of_column), name, "left").withColumn(
            name, F.coalesce("_new", name)).select(*df.columns)
    return df
