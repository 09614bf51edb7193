"""Stock table operators: staging, key cleaning, origin filters and the
canonical summary.

The stock table has one row per destination, origin and year:
``destination, destination_code, origin, origin_code, coverage, data_type,
year, total, male, female, sheet_name``. Every operator here is a narrow
transformation (filter / project), so none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmart.functions.text import contains_ci, normalize_header_name, strip_ws

STOCK_COLUMNS = [
    "destination", "destination_code", "origin", "origin_code", "coverage",
    "data_type", "year", "total", "male", "female", "sheet_name",
]

STAGED_STOCK_COLUMNS = [
    "destination", "origin", "destination_code", "origin_code", "year",
    "total", "male", "female", "coverage", "data_type",
]

SUMMARY_COLUMNS = [
    "destination", "destination_code", "origin", "origin_code", "year",
    "total", "male", "female",
]


def _typed(df: DataFrame, name: str, dtype: str) -> Column:
    """Column `name` cast to `dtype`, or a typed NULL when the input lacks it."""
    if name in df.columns:
        return F.col(name).cast(dtype)
    return F.lit(None).cast(dtype)


def to_year(col: Column) -> Column:
    """Year as int, by way of double so that '2020.0' and 2020.7 cast cleanly."""
    return F.round(col.cast("double")).cast("int")


def stage_stock(stock: DataFrame) -> DataFrame:
    """Staged stock: rows with both destination and origin, typed measures.

    Names and codes are kept as they are (no trimming). Rows with missing
    totals, years or measures stay. `coverage` and `data_type` are carried
    through, as typed NULLs when the input lacks them.
    """
    return (
        stock.where(F.col("destination").isNotNull() & F.col("origin").isNotNull())
        .select(
            F.col("destination").cast("string").alias("destination"),
            F.col("origin").cast("string").alias("origin"),
            _typed(stock, "destination_code", "string").alias("destination_code"),
            _typed(stock, "origin_code", "string").alias("origin_code"),
            to_year(F.col("year")).alias("year"),
            F.col("total").cast("double").alias("total"),
            _typed(stock, "male", "double").alias("male"),
            _typed(stock, "female", "double").alias("female"),
            _typed(stock, "coverage", "string").alias("coverage"),
            _typed(stock, "data_type", "string").alias("data_type"),
        )
    )


def clean_keys(df: DataFrame, required: tuple[str, ...] = ("destination", "origin", "year"),
               strip: tuple[str, ...] = ("destination", "origin")) -> DataFrame:
    """Drop rows missing any `required` key, then strip white space from `strip`.

    The NULL test comes first, so a name of only spaces is kept and becomes ''.
    """
    kept = df.dropna(subset=list(required))
    return kept.withColumns({name: strip_ws(name) for name in strip})


def filter_origin(df: DataFrame, name: str = "brazil") -> DataFrame:
    """Rows whose origin name contains `name`, ignoring case (literal match)."""
    return df.where(contains_ci("origin", name))


def filter_origin_or_code(df: DataFrame, name: str = "brazil", code: str = "bra",
                          year: int | None = None) -> DataFrame:
    """Rows whose origin contains `name` or whose lower-cased origin code is `code`.

    The code is compared as a whole value, untrimmed. With `year`, only that
    year is kept.
    """
    cond = F.coalesce(contains_ci("origin", name), F.lit(False)) | F.coalesce(
        F.lower(F.col("origin_code")) == code.lower(), F.lit(False))
    if year is not None:
        cond = cond & (F.col("year") == year)
    return df.where(cond)


# Candidate names for each summary column, tried in order (exact matches first,
# then substrings): these are the header spellings the stock exports use.
SUMMARY_CANDIDATES = {
    "destination": ["destination", "destination region"],
    "destination_code": ["location code of destination", "destination code"],
    "origin": ["origin", "origin region"],
    "origin_code": ["location code of origin", "origin code"],
    "year": ["year", "period", "date"],
    "total": ["total", "total migrants", "total number of migrants",
              "total number of international migrants"],
    "male": ["male"],
    "female": ["female"],
}
REQUIRED_SUMMARY = ("destination", "origin", "year", "total")


def resolve_summary_columns(columns: list[str]) -> dict[str, str | None]:
    """Map each summary column to an input column by loose name matching.

    Names are compared stripped, lower-cased and with `_` read as space; when
    two inputs normalise alike the later one wins. Every exact match is taken
    before any substring match, and an input column is never used twice, so
    `male` can not take a `female` column.
    """
    normalized: dict[str, str] = {}
    for col in columns:
        normalized[normalize_header_name(col)] = col
    resolved: dict[str, str | None] = {k: None for k in SUMMARY_CANDIDATES}
    used: set[str] = set()
    for out, candidates in SUMMARY_CANDIDATES.items():
        for cand in candidates:
            original = normalized.get(cand)
            if original is not None and original not in used:
                resolved[out] = original
                used.add(original)
                break
    for out, candidates in SUMMARY_CANDIDATES.items():
        if resolved[out] is not None:
            continue
        for cand in candidates:
            # "female" holds the letters of "male".
            hit = next((orig for norm, orig in normalized.items() if orig not in used and
                        cand in (norm.replace("female", "") if out == "male" else norm)), None)
            if hit is not None:
                resolved[out] = hit
                used.add(hit)
                break
    missing = [k for k in REQUIRED_SUMMARY if resolved[k] is None]
    if missing:
        raise ValueError(f"cannot find required columns {missing} among {columns}")
    return resolved


def canonical_summary(df: DataFrame) -> DataFrame:
    """The canonical stock summary: eight columns found by name, typed, rows with a total.

    Fails with `ValueError` when destination, origin, year or total can not be
    found. Absent optional columns are typed NULLs. Repeats are kept.
    """
    cols = resolve_summary_columns(df.columns)

    def pick(out: str, dtype: str) -> Column:
        src = cols[out]
        if src is None:
            return F.lit(None).cast(dtype).alias(out)
        c = F.col(f"`{src}`")
        if out == "year":
            return to_year(c).alias(out)
        return c.cast(dtype).alias(out)

    return df.where(F.col(f"`{cols['total']}`").isNotNull()).select(
        pick("destination", "string"), pick("destination_code", "string"),
        pick("origin", "string"), pick("origin_code", "string"),
        pick("year", "int"), pick("total", "double"),
        pick("male", "double"), pick("female", "double"),
    )
