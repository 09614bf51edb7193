"""Text expressions shared by the loaders and marts.

All helpers return `Column` expressions, so they compile into whole-stage
codegen instead of running in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware: tabs, no-break spaces and
# the other Unicode space separators count, as they do for Python's str.strip.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode included.

    Spark's `trim` only removes ASCII spaces; names in the stock sheets are
    padded with tabs and no-break spaces as well. NULL stays NULL and a name of
    only spaces becomes ''.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def contains_ci(col: Column | str, needle: str) -> Column:
    """Case-insensitive literal substring test (`_` and `%` are not wildcards)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c).contains(needle.lower())


def norm_code(col: Column | str) -> Column:
    """Origin or country code as compared across deliveries: stripped, upper-cased."""
    return F.upper(strip_ws(col))


def sex_of(col: Column | str) -> Column:
    """'male' for `male`/`m`, 'female' for `female`/`f` (any case, padded), else NULL."""
    s = F.lower(strip_ws(col))
    return (
        F.when(s.isin("male", "m"), F.lit("male"))
        .when(s.isin("female", "f"), F.lit("female"))
    )


def normalize_header_name(name: str) -> str:
    """Column-name normal form for loose matching: stripped, lower-cased, `_` as space."""
    return name.strip().lower().replace("_", " ")
