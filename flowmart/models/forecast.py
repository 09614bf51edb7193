"""Forecasts of each series' next total from its own past.

A series is an origin area with an education group. A linear model learns, from all totals before the
target year, how a total follows from the group, the series' last total, the median of its last three,
the mean of all and the years in between. The median keeps single wrong totals, such as zeros, from
misleading it. Nothing from the target year on reaches it, so its error in that year
shows how well the next one can be forecast; a random split of rows can't tell that.

A series has one row for each year, so the window over a series stays small.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["origin_code", "education_group"]
PAST = ["previous_total", "recent_total", "mean_total", "years_between"]


def with_past(panel: DataFrame, target_year: int) -> DataFrame:
    """Each known total before `target_year` with what came before it, and a row for that year itself.

    Series without a known total before the target year have no row."""
    known = panel.select(*SERIES, "year", F.col("total_migrants").cast("double").alias("total")).where(
        (F.col("year") < target_year) & F.col("total").isNotNull())
    target = known.select(*SERIES).distinct().withColumns(
        {"year": F.lit(target_year), "total": F.lit(None).cast("double")})
    size = F.size("recent")
    middle = [F.get("recent", F.floor(place / 2).cast("int")) for place in (size - 1, size)]
    before = Window.partitionBy(*SERIES).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return known.unionByName(target).withColumns({
        "previous_total": F.last("total").over(before),
        "recent": F.sort_array(F.collect_list("total").over(before.rowsBetween(-3, -1))),
        "mean_total": F.avg("total").over(before),
        "years_between": F.col("year") - F.last("year").over(before),
    }).withColumn("recent_total", (middle[0] + middle[1]) / 2).drop("recent")


def fit_forecaster(past: DataFrame, target_year: int) -> PipelineModel:
    """The model of totals before `target_year` that have a total before them.

    Raises `ValueError` if no series has two."""
    rows = past.where((F.col("year") < target_year) & F.col("previous_total").isNotNull())
    if rows.isEmpty():
        raise ValueError(f"no series has two totals before {target_year}")
    return Pipeline(stages=[
        StringIndexer(inputCol="education_group", outputCol="group_code", stringOrderType="alphabetAsc",
                      handleInvalid="keep"),
        OneHotEncoder(inputCol="group_code", outputCol="group", handleInvalid="keep"),
        VectorAssembler(inputCols=["group", *PAST], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="total", solver="normal", regParam=1e-6),
    ]).fit(rows)


def forecast(model: PipelineModel, past: DataFrame, target_year: int) -> DataFrame:
    """(origin_code, education_group, previous_total, prediction) for each series.

    Predictions are whole persons and never negative. Whole numbers also hide the last digits of the
    model's sums, which depend on the order in which tasks end."""
    scored = model.transform(past.where(F.col("year") == target_year))
    return scored.select(*SERIES, "previous_total", F.greatest(F.bround("prediction"), F.lit(0.0)).alias("prediction"))


def with_label(forecasts: DataFrame, panel: DataFrame, target_year: int) -> DataFrame:
    """`forecasts` with `label`, the series' total in the target year, where it is known."""
    actual = panel.where(F.col("year") == target_year).select(
        *[F.col(c).alias(f"_{c}") for c in SERIES], F.col("total_migrants").cast("double").alias("label"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SERIES]
    return forecasts.join(actual, same, "left").select(*SERIES, "previous_total", "label", "prediction")
