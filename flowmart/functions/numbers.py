"""Numeric parsing of measure text.

Counts and measures arrive as text (`'12'`, `'1e3'`, `'..'`, `'12d'`,
`'1 234'`, `'NaN'`). A value is accepted only when, stripped of white space,
it is an optional sign, digits, an optional fraction and an optional exponent.
Spark's own `try_cast` is looser (it accepts `'12d'` and `'NaN'`), so the
pattern guards the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowmart.functions.text import strip_ws

# Decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_decimal(col: Column | str) -> Column:
    """True when the stripped text is a decimal number; NULL input gives false."""
    return F.coalesce(strip_ws(_col(col)).rlike(DECIMAL_PATTERN), F.lit(False))


def is_blank(col: Column | str) -> Column:
    """True for NULL or text that is empty after stripping."""
    c = _col(col)
    return c.isNull() | (strip_ws(c) == "")


def parse_decimal(col: Column | str) -> Column:
    """The number written in the text, or NULL; never raises, never NaN.

    A number too large for a double (such as 1e1000) is NULL rather than
    infinite, so it cannot poison a sum.
    """
    s = strip_ws(_col(col))
    value = s.try_cast("double")
    return F.when(s.rlike(DECIMAL_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def safe_ratio(num: Column, den: Column) -> Column:
    """`num / den`, NULL when either side is NULL or the denominator is 0."""
    return F.try_divide(num, F.when(den != 0, den))
