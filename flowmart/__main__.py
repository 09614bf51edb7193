"""Command-line runs, for spark-submit or `python -m flowmart`.

    python -m flowmart ingest --census-root DIR --workbooks DIR
    python -m flowmart transform
    python -m flowmart year-summary
    python -m flowmart outflow [--name brazil --code bra --limit 20 --year 2024]
    python -m flowmart all --census-root DIR --workbooks DIR [--limit 20]
    python -m flowmart marts
    python -m flowmart train --features PATH
    python -m flowmart score --scenarios PATH

Tables are read from and written to the store root (`spark.flowmart.store`).
Reports print their first rows; every result is also a stored table or view.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from flowmart.models import forest
from flowmart.operators import census, ranking, stock
from flowmart.plans import ingest_jobs, marts_build
from flowmart.session import build_session, store_path
from flowmart.sources.tables import read_table, replaced_table, write_table


def transform(spark: SparkSession) -> DataFrame:
    """Rebuild and store the canonical summary from the stored stock table."""
    write_table(stock.canonical_summary(read_table(spark, ingest_jobs.STOCK_TABLE)),
                ingest_jobs.SUMMARY_TABLE)
    return read_table(spark, ingest_jobs.SUMMARY_TABLE)


def year_summary(spark: SparkSession, name: str = "year_summary") -> DataFrame:
    """Sum the stored census table's counts by every other column and store it."""
    return replaced_table(census.sum_by_all(read_table(spark, ingest_jobs.CENSUS_TABLE)), name)


def outflow(spark: SparkSession, name: str, code: str, limit: int, year: int | None) -> DataFrame:
    """Rebuild the summary, then one origin's top destinations."""
    return ranking.top_destinations(transform(spark), name, code, limit, year)


def marts(spark: SparkSession) -> DataFrame:
    """Build the raw, staging and mart relations over the stored tables."""
    return marts_build.build_marts(spark, read_table(spark, ingest_jobs.STOCK_TABLE),
                                   read_table(spark, ingest_jobs.CENSUS_TABLE))


def train(spark: SparkSession, features_path: str, trees: int, seed: int) -> DataFrame:
    """Fit the forest on an education feature table and save it with its encoder."""
    rows = forest.training_set(spark.read.parquet(features_path))
    train_part, _ = forest.split_train_test(rows, seed)
    model = forest.fit_forest(train_part, trees, seed)
    path = forest.save_model(model, store_path(spark, "models/outflow_forest"))
    return spark.createDataFrame([(path, trees)], "model string, trees int")


def score(spark: SparkSession, scenarios_path: str) -> DataFrame:
    """Score a scenario table with the saved model and store the predictions."""
    model = forest.load_model(store_path(spark, "models/outflow_forest"))
    scored = forest.score_scenarios(model, spark.read.parquet(scenarios_path))
    write_table(scored, "scenario_predictions")
    return read_table(spark, "scenario_predictions")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="flowmart", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="mode", required=True)
    for mode in ("ingest", "all"):
        p = sub.add_parser(mode)
        p.add_argument("--census-root", required=True)
        p.add_argument("--workbooks", required=True)
        p.add_argument("--limit", type=int, default=20)
    sub.add_parser("transform")
    sub.add_parser("year-summary")
    p = sub.add_parser("outflow")
    p.add_argument("--name", default="brazil")
    p.add_argument("--code", default="bra")
    p.add_argument("--limit", type=int, default=20)
    p.add_argument("--year", type=int)
    sub.add_parser("marts")
    p = sub.add_parser("train")
    p.add_argument("--features", required=True)
    p.add_argument("--trees", type=int, default=50)
    p.add_argument("--seed", type=int, default=42)
    p = sub.add_parser("score")
    p.add_argument("--scenarios", required=True)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"flowmart-{args.mode}")
    if args.mode == "ingest":
        result = ingest_jobs.ingest(spark, args.census_root, args.workbooks)
    elif args.mode == "all":
        result = ingest_jobs.all_mode(spark, args.census_root, args.workbooks, args.limit)
    elif args.mode == "transform":
        result = transform(spark)
    elif args.mode == "year-summary":
        result = year_summary(spark)
    elif args.mode == "outflow":
        result = outflow(spark, args.name, args.code, args.limit, args.year)
    elif args.mode == "marts":
        result = marts(spark)
    elif args.mode == "train":
        result = train(spark, args.features, args.trees, args.seed)
    else:
        result = score(spark, args.scenarios)
    result.show(args.limit if hasattr(args, "limit") else 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
