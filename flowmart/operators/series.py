"""Period-over-period series: previous value, change and growth rate.

A series is the rows sharing the `by` columns (a NULL key is a series of its
own), ordered by `order`. "Previous" is the previous *row* present, which in
the stock data is 4 or 5 years back. Callers aggregate first, so a window
partition holds one row per period of a series: its size is bounded by the
number of periods, however skewed the raw rows are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmart.functions.numbers import safe_ratio


def _window(by: list[str], order: str) -> Window:
    return Window.partitionBy(*by).orderBy(F.col(order).asc_nulls_first())


def with_previous(df: DataFrame, value: str, by: list[str], order: str = "year",
                  name: str = "previous_year_total") -> DataFrame:
    """Attach the series' previous row's `value` (NULL on the first row)."""
    return df.withColumn(name, F.lag(value).over(_window(by, order)))


def with_delta(df: DataFrame, value: str, by: list[str], order: str = "year",
               name: str = "year_delta", previous: str | None = None) -> DataFrame:
    """`value` minus the previous row's value; NULL when either is NULL."""
    if previous is None:
        return df.withColumn(name, F.col(value) - F.lag(value).over(_window(by, order)))
    return df.withColumn(name, F.col(value) - F.col(previous))


def with_growth(df: DataFrame, value: str, by: list[str], order: str = "year",
                previous: str = "previous_year_total", delta: str = "year_delta",
                rate: str = "growth_rate") -> DataFrame:
    """Previous value, change and growth rate (change / previous, not annualised).

    The growth rate is NULL when the previous value is NULL or 0. One window
    is evaluated; the change reuses the lagged column.
    """
    out = with_previous(df, value, by, order, previous)
    out = out.withColumn(delta, F.col(value) - F.col(previous))
    return out.withColumn(rate, safe_ratio(F.col(delta), F.col(previous)))


def growth_analysis(features: DataFrame, flag_group: str = "high education",
                    by: tuple[str, ...] = ("origin_code", "education_group")) -> DataFrame:
    """Growth of education outflow per series, with a 0/1 flag for one group.

    Ordered by year descending, then growth rate descending, NULLs last.
    """
    out = with_growth(features, "total_migrants", list(by))
    flag = F.when(F.col("education_group") == flag_group, 1).otherwise(0).cast("int")
    return (
        out.select(*[c for c in by if c != "education_group"], "year", "education_group",
                   "total_migrants", "previous_year_total", "year_delta", "growth_rate",
                   flag.alias("high_education_flag"))
        .orderBy(F.col("year").desc_nulls_last(), F.col("growth_rate").desc_nulls_last())
    )


def yearly(df: DataFrame, total: str, series: list[str], year: str = "year") -> DataFrame:
    """One row for each series and year from its first to its last row, `reported` telling them apart.

    Years without a row get the value on the straight line between the nearest rows before and after.
    `df` has one row for each series and year, so a window holds the years of one series."""
    order = Window.partitionBy(*series).orderBy(year)
    following = df.withColumns({"_year": F.lead(year).over(order), "_total": F.lead(total).over(order)})
    years = F.sequence(F.col(year), F.coalesce(F.col("_year") - 1, F.col(year)))
    passed = (F.col("_at") - F.col(year)) / (F.col("_year") - F.col(year))
    value = F.when(F.col("_at") == F.col(year), F.col(total)).otherwise(
        F.col(total) + (F.col("_total") - F.col(total)) * passed)
    return following.withColumn("_at", F.explode(years)).select(
        *series, F.col("_at").alias(year), value.alias(total), (F.col("_at") == F.col(year)).alias("reported"))
