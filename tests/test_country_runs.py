"""Country runs against reference SQL over the source tables, and their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from flowmart.operators import countries, series
from flowmart.plans import country_runs as runs
from tests.conftest import assert_same_rows, normalize, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,sql", [
    (runs.annual_series, runs.ANNUAL_SERIES_SQL), (runs.release_check, runs.RELEASE_CHECK_SQL),
    (runs.migration_balance, runs.MIGRATION_BALANCE_SQL), (runs.census_stock_comparison, runs.CENSUS_STOCK_SQL),
    (runs.education_estimate, runs.EDUCATION_ESTIMATE_SQL), (runs.profile_cube, runs.PROFILE_CUBE_SQL),
    (runs.destination_coverage, runs.DESTINATION_COVERAGE_SQL), (runs.migration_flows, runs.MIGRATION_FLOWS_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_reference_sql(spark, run, sql, scale):
    assert assert_same_rows(run(spark, tables_dir(scale)), sql, tables_dir(scale))


def test_years_between_reports(spark):
    given = spark.createDataFrame([("a", 1990, 10.0), ("a", 1992, 20.0), ("a", 1993, 0.0), ("b", 2000, 5.0)],
                                  "origin string, year int, total double")
    found = [tuple(r) for r in series.yearly(given, "total", ["origin"]).orderBy("origin", "year").collect()]
    assert found == [("a", 1990, 10, True), ("a", 1991, 15, False), ("a", 1992, 20, True), ("a", 1993, 0, True),
                     ("b", 2000, 5, True)]


STOCK = "destination string, destination_code string, origin string, year int, total double"


def test_release_changes(spark):
    old = spark.createDataFrame([("Chile", "152", "Peru", 2020, 3.0), (" chile\t", "152", "PERU", 2020, 4.0),
                                 ("Chile", "152", "Peru", 2015, None), ("Chile", "152", "Peru", 2010, None),
                                 ("Japan", None, "Peru", 2020, 1.0), (None, None, "Peru", 2020, 9.0)], STOCK)
    new = spark.createDataFrame([("Chile", "152", "Peru", 2020, 7.0), ("Chile", "152", "Peru", 2015, 0.0),
                                 ("Chile", "152", "Peru", 2010, None), ("", None, "Peru", 2020, None)], STOCK)
    assert normalize(map(tuple, countries.release_changes(old, new).collect())) == normalize([
        ("chile", "peru", 2015, "changed", None, 0.0, None), ("japan", "peru", 2020, "removed", 1.0, None, None),
        ("", "peru", 2020, "added", None, None, None)])
    assert countries.release_changes(old, old).count() == 0


def test_balance_counts_both_sides(spark):
    stock = spark.createDataFrame([
        ("Chile", "152", "Peru", 2020, 3.0), ("Peru", "604.0", "chile ", 2020, 1.0), ("Peru", "604", "Peru", 2020, 5.0),
        ("World", "900", "Peru", 2020, 50.0), ("Asia", " 935.0", "Peru", 2020, 50.0), ("Japan", "JPN", "Peru", 2020, 2.0),
        (" ", "1", "Peru", 2020, 9.0)], STOCK)
    found = countries.migration_balance(stock)
    assert normalize(map(tuple, found.collect())) == normalize([
        ("chile", 2020, 3.0, 1.0, 2.0), ("peru", 2020, 6.0, 10.0, -4.0), ("japan", 2020, 2.0, None, None)])


def test_estimates_add_up_to_the_stock(spark):
    found = runs.education_estimate(spark, tables_dir()).groupBy("destination", "year").agg(
        F.sum("share").alias("share"), F.sum("estimate").alias("estimate"), F.first("stock_total").alias("stock"))
    assert all(abs(r.share - 1) < 1e-9 and abs(r.estimate - r.stock) <= 1e-9 * r.stock for r in found.collect())


def test_cube_subtotals_are_sums_of_what_they_hide(spark):
    cube = runs.profile_cube(spark, tables_dir()).persist()
    kept = ["data_period", "origin", "education", "sex"]
    detailed = cube.where("education is not null and sex is not null and age_group is not null").groupBy(*kept).agg(F.sum("lines"))
    hidden = cube.where("education is not null and sex is not null and age_group is null").select(*kept, "lines")
    assert normalize(map(tuple, detailed.collect())) == normalize(map(tuple, hidden.collect()))


def test_losses_are_dealt_to_gains(spark):
    stock = spark.createDataFrame(
        [(d, None, "Peru", y, t) for d, y, t in [
            ("Chile", 2010, 50.0), ("Chile", 2020, 20.0), ("Japan", 2010, 0.0), ("Japan", 2020, 40.0),
            ("Spain ", 2010, 10.0), ("SPAIN", 2020, 30.0), ("Italy", 2020, 9.0), ("Peru", 2010, 1.0), ("Peru", 2020, 7.0)]]
        + [("Asia", "935", "Peru", 2010, 1.0), ("Chile", None, "Cuba", 2005, 5.0), ("Chile", None, "Cuba", 2020, 9.0)], STOCK)
    assert normalize(map(tuple, countries.estimated_flows(stock).collect())) == normalize([
        ("peru", 2010, 2020, a, b, n) for a, b, n in [
            ("chile", "japan", 20.0), ("chile", "spain", 10.0), ("peru", "japan", 20.0), ("peru", "spain", 10.0)]])


def test_arrivals_less_departures_are_the_change(spark):
    flows = runs.migration_flows(spark, tables_dir()).persist()
    assert flows.where("migrants <= 0 or from_country = to_country").count() == 0
    key = ["origin", "from_year", "to_year"]
    both = flows.select(*key, F.col("to_country").alias("country")).intersect(
        flows.select(*key, F.col("from_country").alias("country")))
    assert flows.count() > 0 and both.count() == 0
