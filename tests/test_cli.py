"""Command-line runs over stored tables."""

from __future__ import annotations


from flowmart import __main__ as cli
from flowmart.plans import ingest_jobs
from flowmart.sources.tables import read_table, write_table


def test_transform_year_summary_outflow_and_model(spark, sf):
    write_table(spark.read.parquet(f"{sf}/stock_long.parquet"), ingest_jobs.STOCK_TABLE)
    census = spark.read.parquet(f"{sf}/census_rows.parquet").drop("file_id")
    write_table(census, ingest_jobs.CENSUS_TABLE)
    summary = cli.transform(spark)
    assert summary.count() == spark.read.parquet(f"{sf}/stock_long.parquet") \
        .where("total is not null").count()
    totals = cli.year_summary(spark)
    assert totals.columns[-1] == "total"
    top = cli.outflow(spark, "brazil", "bra", 5, 2020).collect()
    assert len(top) <= 5 and all(r.year == 2020 for r in top)
    report = {r.relation: r.rows for r in cli.marts(spark).collect()}
    assert report["stg_stock"] and report["census_features"] is not None
    cli.train(spark, f"{sf}/education_panel.parquet", 10, 42)
    scored = cli.score(spark, f"{sf}/scenarios.parquet")
    assert scored.count() == spark.read.parquet(f"{sf}/scenarios.parquet").count()
    assert read_table(spark, "scenario_predictions").count() == scored.count()


def test_command_line_entry(spark, sf, capsys):
    write_table(spark.read.parquet(f"{sf}/stock_long.parquet"), ingest_jobs.STOCK_TABLE)
    assert cli.main(["outflow", "--limit", "3", "--year", "2020"]) == 0
    out = capsys.readouterr().out
    assert "destination" in out and "2020" in out
