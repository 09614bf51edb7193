"""Carrying a caller's rows through an operator unchanged.

The operators here work on frames whose columns they do not know. `packed` puts all of a
frame's columns into one struct, so that working columns cannot clash with them, and
`unpacked` brings them back. A caller's column that has the name of a result column, in any
letter case, gives way to the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """One struct `row` of all columns of `df`, and the given working columns."""
    return df.select(F.struct(*[df[f"`{name}`"] for name in df.columns]).alias("row"),
                     *[value.alias(name) for name, value in columns.items()])


def unpacked(df: DataFrame, *results: str) -> DataFrame:
    """The columns packed in `row`, then the named result columns of `df`."""
    taken = {name.lower() for name in results}
    names = [f.name for f in df.schema["row"].dataType.fields if f.name.lower() not in taken]
    return df.select(*[F.col("row").getField(name).alias(name) for name in names], *results)


def digest(*columns: Column) -> Column:
    """A 128-bit key of the given values, for rows that are too long to compare. Null counts
    as a value of its own."""
    parts = [F.coalesce(F.concat(F.lit("="), c.cast("string")), F.lit("-")) for c in columns]
    return F.unhex(F.md5(F.concat_ws("\x01", *parts)))
