"""Single CSV exports: junk lines before the header, and typed loading.

`read_clean_csv` finds the header as the first line with enough non-blank cells
and parses every later non-empty line with `from_csv`, all columns as text.
Lines are ordered by (split start, position within the split), which is the
file order however the file is split, so the file is read in parallel. Only a
file whose quoted cells hold line breaks is read by one task, as nobody can tell
from a later part of it where a record begins.

`infer_types` gives each text column the narrowest of bigint, double and
string that all its non-empty values parse as. It is one distributed
aggregation over the data (two booleans per column), so it needs no sample
on the driver and sees every value.
"""

from __future__ import annotations

import csv
import io
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.sources.csv_tree import _NO_NULL, odd_quotes

_INTEGER = r"^[+-]?[0-9]+$"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_OUTSIDE_QUOTES = r'"([^"]|"")*"'


def _lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(
        "value",
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )


def nonblank_cells(value: Column) -> Column:
    """Number of cells of a CSV line that are not blank (quoted text counts once)."""
    masked = F.regexp_replace(F.regexp_replace(value, r'"([^"]|"")+"', "x"), '""', "")
    return F.size(F.filter(F.split(masked, ","), lambda c: F.trim(c) != ""))


def _field_count(value: Column) -> Column:
    """Number of CSV fields on a line: commas outside quoted text, plus one."""
    unquoted = F.regexp_replace(value, _OUTSIDE_QUOTES, "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


def _header_line(lines: DataFrame, min_cells: int, where: Column) -> list:
    """The first qualifying line within `where` (top-1, no full sort)."""
    return (lines.where(where & (nonblank_cells(F.col("value")) >= min_cells))
            .orderBy("_block", "_pos").limit(1).collect())


def _lines_after(lines: DataFrame, block: int, pos: int, schema: str) -> DataFrame:
    """The lines after the header as (cells `_r`, number of cells `_n`)."""
    after = (F.col("_block") > block) | ((F.col("_block") == block) & (F.col("_pos") > pos))
    return lines.where(after & (F.col("value") != "")).select(
        F.from_csv("value", schema, {"nullValue": _NO_NULL, "emptyValue": "", "escape": '"',
                                     "ignoreLeadingWhiteSpace": "true"}).alias("_r"),
        _field_count(F.col("value")).alias("_n"))


def _records_after(spark: SparkSession, path: str, names: list[str], schema: str) -> DataFrame:
    """The same for a file whose records span lines; the header is the first record with its cells."""
    cells = [f"_c{i}" for i in range(len(names))]
    records = (spark.read.schema(f"{schema}, _short string").option("columnNameOfCorruptRecord", "_short")
               .option("multiLine", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "true")
               .option("nullValue", _NO_NULL).option("emptyValue", "").csv(path)
               .withColumn("_pos", F.monotonically_increasing_id()))
    same = [F.coalesce(F.trim(c), F.lit("")) == name for c, name in zip(cells, names)]
    header = records.where(reduce(Column.__and__, same)).select("_pos").first()["_pos"]
    # Records with fewer cells than the header come with their text.
    return records.where(F.col("_pos") > header).select(
        F.struct(*cells).alias("_r"), F.coalesce(_field_count(F.col("_short")), F.lit(len(names))).alias("_n"))


def read_clean_csv(spark: SparkSession, path: str, empty_as: str | None = "",
                   min_cells: int = 1) -> DataFrame:
    """Read a CSV whose header follows junk lines; every column as text.

    The header is the first line with at least `min_cells` non-blank cells:
    with 2, a one-cell title line above the header is junk. After it only empty
    lines are dropped, so a `,,` line is kept: its cells are `empty_as`
    ('' by default) and the cells it lacks are NULL. A present empty cell is
    also `empty_as`, quoted or not. A line break inside quotes belongs to its cell. Raises if
    no line has enough non-blank cells.
    """
    lines = _lines_in_order(spark, path)
    first = _header_line(lines, min_cells, F.col("_block") == 0) or \
        _header_line(lines, min_cells, F.lit(True))
    if not first:
        raise ValueError(f"no header line in {path}")
    names = [c.strip() for c in next(csv.reader(io.StringIO(first[0]["value"]), skipinitialspace=True))]
    schema = ", ".join(f"`_c{i}` string" for i in range(len(names)))
    if lines.where(odd_quotes(F.col("value"))).isEmpty():
        parsed = _lines_after(lines, first[0]["_block"], first[0]["_pos"], schema)
    else:
        parsed = _records_after(spark, path, names, schema)
    fill = F.lit(empty_as) if empty_as is not None else F.lit(None).cast("string")
    return parsed.select(*[
        F.when(F.lit(i) < F.col("_n"), F.coalesce(F.nullif(F.col(f"_r._c{i}"), F.lit("")), fill)).alias(name)
        for i, name in enumerate(names)
    ])


def read_csv_text(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """A CSV with a header, every column as text; empty cells are NULL."""
    wrapped = not spark.read.text(path).where(odd_quotes(F.col("value"))).isEmpty()
    return (spark.read.option("header", "true").option("escape", '"').option("sep", sep)
            .option("multiLine", str(wrapped).lower()).csv(path))


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each text column to the narrowest of bigint, double, string.

    A column is bigint when every non-empty value is a whole number in range,
    double when every one parses as a number, else (or when it has no
    non-empty value) it stays text. Empty
    values become NULL in typed columns; text columns keep their values.
    """
    def nonempty(c: str) -> Column:
        return F.when(F.col(c) != "", F.col(c))

    checks = []
    for c in df.columns:
        v = nonempty(c)
        whole = v.rlike(_INTEGER) & v.try_cast("bigint").isNotNull()
        # The cast takes "12d", "0x1p3" and "NaN" for numbers too.
        number = F.trim(v).rlike(_NUMBER) & v.try_cast("double").isNotNull()
        checks.append(F.bool_and(v.isNull() | whole).alias(f"{c}__l"))
        checks.append(F.bool_and(v.isNull() | number).alias(f"{c}__d"))
        checks.append(F.count(v).alias(f"{c}__n"))
    flags = df.agg(*checks).first() if df.columns else None
    out = []
    for c in df.columns:
        if not flags[f"{c}__n"]:
            out.append(F.col(c))
        elif flags[f"{c}__l"]:
            out.append(nonempty(c).cast("bigint").alias(c))
        elif flags[f"{c}__d"]:
            out.append(nonempty(c).cast("double").alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def read_typed_csv(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Load a CSV with a header (cells split on `sep`), each column typed by `infer_types`."""
    return infer_types(read_csv_text(spark, path, sep))
