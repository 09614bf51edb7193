"""Approximate census statistics for sizing and outlier checks.

These use Spark's mergeable sketches: HyperLogLog++ for distinct counts and
the Greenwald-Khanna summary behind `percentile_approx` for quantiles. Each
task builds a small sketch of its rows and only sketches cross the shuffle,
so memory per group stays bounded however many lines a period holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmart.functions.numbers import parse_decimal
from flowmart.functions.text import strip_ws
from flowmart.operators.census import origin_lines

TUPLE_COLUMNS = ("coub", "country", "sex", "edu_lfs", "age_lfs", "occupation")


def distinct_tuples_by_period(lines: DataFrame, columns: tuple[str, ...] = TUPLE_COLUMNS,
                              rsd: float = 0.01) -> DataFrame:
    """Estimated distinct dimension tuples per period (NULL equal to NULL) and exact line count.

    The hash skips NULL fields, so each value is marked, and NULL has a mark of its own: the
    tuples (NULL, x) and (x, NULL) are different.
    """
    marked = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in columns]
    return lines.groupBy("data_period").agg(
        F.approx_count_distinct(F.struct(*marked), rsd)
        .cast("long").alias("distinct_tuples"),
        F.count(F.lit(1)).cast("long").alias("lines"),
    )


def count_quantiles(lines: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of valid counts per period (values taken from the data).

    With `accuracy` 10 000 the rank error is at most 0.01% of a period's
    values.
    """
    values = lines.select("data_period", parse_decimal("number").alias("value")) \
        .where(F.col("value").isNotNull())
    q = F.percentile_approx("value", list(probabilities), accuracy)
    out = values.groupBy("data_period").agg(q.alias("_q"))
    names = [f"p{round(p * 100)}" for p in probabilities]
    return out.select("data_period", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def top_destinations_by_share(lines: DataFrame, origin: str = "BRA",
                              min_share: float = 0.02) -> DataFrame:
    """Destinations holding at least `min_share` of one origin's counted migrants.

    Counts are the valid, non-negative numbers. Destinations are few (one per
    country), so the per-destination sums are computed exactly with a
    partially aggregated `groupBy`; the grand total is one more aggregate
    over those sums, and the share test is a filter against it.
    """
    value = parse_decimal("number")
    per_dest = (
        origin_lines(lines, origin)
        .select(strip_ws("country").alias("destination"), value.alias("value"))
        .where(F.col("destination").isNotNull() & (F.col("value") >= 0))
        .groupBy("destination").agg(F.sum("value").alias("total"))
    ).persist()
    grand = per_dest.agg(F.sum("total")).first()[0]
    if not grand:
        return per_dest.where(F.lit(False))
    return per_dest.where(F.col("total") / F.lit(grand) >= min_share).select("destination", "total")
