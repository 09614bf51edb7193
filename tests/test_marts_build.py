"""The marts build: every relation built, counts equal the individual runs."""

from __future__ import annotations


from flowmart.plans import marts_build
from flowmart.plans import census_runs, stock_runs
from tests.conftest import duck


def test_marts_build_counts(spark, sf):
    report = {r.relation: r for r in marts_build.build_marts_from_tables(spark, sf).collect()}
    con = duck(sf)
    n = lambda sql: con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
    assert report["raw_stock"].rows == n("SELECT * FROM stock_long")
    assert report["raw_census"].rows == n("SELECT * FROM census_rows")
    assert report["stg_stock"].rows == n(stock_runs.STAGED_STOCK_SQL)
    assert report["stg_census"].rows == n(census_runs.STAGED_CENSUS_SQL)
    assert report["flow_features"].rows == n(stock_runs.FLOW_FEATURES_SQL)
    assert report["outflow_by_destination"].rows == n(stock_runs.OUTFLOW_BY_DESTINATION_SQL)
    assert report["outflow_by_year"].rows == n(stock_runs.OUTFLOW_BY_YEAR_SQL)
    assert report["sex_breakdown"].rows == n(stock_runs.SEX_BREAKDOWN_SQL)
    assert report["census_features"].rows == n(census_runs.ORIGIN_FEATURES_SQL)
    assert {r.kind for r in report.values()} == {"view", "table"}


def test_failure_stops_only_dependents(spark, sf):
    stock = spark.read.parquet(f"{sf}/stock_long.parquet").drop("origin")
    census = spark.read.parquet(f"{sf}/census_rows.parquet")
    report = {r.relation: r.rows for r in marts_build.build_marts(spark, stock, census).collect()}
    assert report["stg_stock"] is None and report["flow_features"] is None
    assert report["census_features"] is not None and report["raw_stock"] is not None
