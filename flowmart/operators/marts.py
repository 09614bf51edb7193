"""Stock marts: per-row flow features and totals by sex with sex ratios.

"Sex totals" are ``total_migrants = sum(total)``, ``total_male = sum(male)``
and ``total_female = sum(female)``; each sum skips NULLs on its own, so the
ratios (a ratio of sums, NULL when the total is NULL or 0) need not add up
to 1. Aggregations are plain `groupBy().agg()`, which Spark plans as a
partial aggregate before the shuffle and a final one after it: a hot
destination or origin is pre-summed inside each task, so skew does not
concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmart.functions.numbers import safe_ratio
from flowmart.functions.text import strip_ws
from flowmart.operators.stock import filter_origin


def sex_totals() -> list[Column]:
    """The three sums behind every sex-ratio mart."""
    return [
        F.sum("total").alias("total_migrants"),
        F.sum("male").alias("total_male"),
        F.sum("female").alias("total_female"),
    ]


def with_sex_ratios(df: DataFrame, total: str = "total_migrants",
                    male: str = "total_male", female: str = "total_female") -> DataFrame:
    """Add male and female ratios of the summed totals (NULL when the total is NULL or 0)."""
    return df.withColumns({
        "male_ratio": safe_ratio(F.col(male), F.col(total)),
        "female_ratio": safe_ratio(F.col(female), F.col(total)),
    })


def flow_features(staged: DataFrame, origin: str = "brazil") -> DataFrame:
    """Per staged row of one origin: sex ratios, male-female difference and its ratio.

    All four features are NULL when the total is NULL or 0, even the plain
    difference.
    """
    usable = F.col("total").isNotNull() & (F.col("total") != 0)
    diff = F.col("male") - F.col("female")
    return filter_origin(staged, origin).select(
        "destination", "origin", "destination_code", "origin_code", "year",
        "total", "male", "female", "coverage", "data_type",
        F.when(usable, F.col("male") / F.col("total")).alias("male_ratio"),
        F.when(usable, F.col("female") / F.col("total")).alias("female_ratio"),
        F.when(usable, diff).alias("sex_difference"),
        F.when(usable, diff / F.col("total")).alias("sex_difference_ratio"),
    )


def outflow_by_destination(staged: DataFrame, origin: str = "brazil") -> DataFrame:
    """One origin's sex totals and ratios per destination (exact text) and year."""
    agg = (
        filter_origin(staged, origin)
        .where(F.col("destination").isNotNull())
        .groupBy("destination", "year")
        .agg(*sex_totals())
    )
    return with_sex_ratios(agg).orderBy(
        F.col("year").asc_nulls_last(), F.col("total_migrants").desc_nulls_last())


def outflow_by_year(staged: DataFrame, origin: str = "brazil") -> DataFrame:
    """One origin's sex totals and ratios per year."""
    agg = filter_origin(staged, origin).groupBy("year").agg(*sex_totals())
    return with_sex_ratios(agg).orderBy(F.col("year").asc_nulls_last())


def sex_breakdown(staged: DataFrame, origin: str | None = None) -> DataFrame:
    """Sex totals, row counts and ratios per (data type, year), over all origins.

    A NULL data type is read as 'unknown'. The data type is a group key but is
    not output, so one year can have several rows. With `origin`, only that
    origin's rows are counted.
    """
    rows = staged if origin is None else filter_origin(staged, origin)
    agg = (
        rows.groupBy(F.coalesce(F.col("data_type"), F.lit("unknown")).alias("_type"), "year")
        .agg(*sex_totals(), F.count(F.lit(1)).alias("row_count"))
    )
    return (
        with_sex_ratios(agg)
        .orderBy(F.col("year").asc_nulls_last(), F.col("total_migrants").desc_nulls_last())
        .select("year", "total_migrants", "total_male", "total_female", "row_count",
                "male_ratio", "female_ratio")
    )


def education_features(staged: DataFrame, group: Column, origin: str = "brazil") -> DataFrame:
    """One origin's sex totals, row counts and ratios per year and education group.

    The rule that assigns a row to an education group is the caller's `group`
    expression (any `Column` over the staged columns); rows it maps to NULL
    form their own group.
    """
    agg = (
        filter_origin(staged, origin)
        .groupBy("year", group.alias("education_group"))
        .agg(*sex_totals(), F.count(F.lit(1)).alias("row_count"))
    )
    return with_sex_ratios(agg).orderBy(
        F.col("year").asc_nulls_last(), F.col("education_group").asc_nulls_last())


def outflow_by_destination_all_origins(stock: DataFrame) -> DataFrame:
    """Sex totals and ratios per (origin, destination, year) for every origin in one pass.

    Keys are normalised: origin stripped and lower-cased, destination stripped.
    """
    agg = (
        stock.where(F.col("destination").isNotNull() & F.col("origin").isNotNull()
                    & F.col("year").isNotNull())
        .groupBy(F.lower(strip_ws("origin")).alias("origin"),
                 strip_ws("destination").alias("destination"), "year")
        .agg(*sex_totals())
    )
    return with_sex_ratios(agg)


def origin_shares(stock: DataFrame) -> DataFrame:
    """Each origin's share of a destination's stock per year.

    Keys are normalised (origin stripped and lower-cased, destination
    stripped); rows without destination, origin, year or total are left out.
    The share is the origin's total over the destination-year total (NULL
    when that is 0). The window runs after aggregation, so a partition holds
    one row per origin of a destination-year.
    """
    pairs = (
        stock.where(F.col("destination").isNotNull() & F.col("origin").isNotNull()
                    & F.col("year").isNotNull() & F.col("total").isNotNull())
        .groupBy(strip_ws("destination").alias("destination"), "year",
                 F.lower(strip_ws("origin")).alias("origin"))
        .agg(F.sum("total").alias("total"))
    )
    whole = Window.partitionBy("destination", "year")
    return pairs.withColumn("destination_total", F.sum("total").over(whole)) \
        .withColumn("share", safe_ratio(F.col("total"), F.col("destination_total")))
