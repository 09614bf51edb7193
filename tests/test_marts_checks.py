"""Checks of the mart relations: against reference SQL, and on relations with known faults."""

from __future__ import annotations

import pytest

from flowmart.plans import marts_checks as checks
from tests.conftest import assert_same_rows, tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, scale):
    assert_same_rows(checks.checked_marts(spark, tables_dir(scale)), checks.MARTS_CHECKS_SQL, tables_dir(scale))


def test_faults_are_counted_and_none_stops_the_others(spark):
    spark.createDataFrame([("a", None, 1.0, 0.5, None), ("a", None, 1.0, 1.5, 0.5), ("b", 2020, 1.0, -0.1, 2.0),
                           ("b", 2020, 1.0, 1.0 + 1e-12, 0.0), ("b", 2020, None, None, None)],
                          "destination string, year int, total_migrants double, male_ratio double, female_ratio double"
                          ).createOrReplaceTempView("faulty_outflow")
    spark.createDataFrame([(3.5,), (None,)], "total double").createOrReplaceTempView("faulty_flows")
    spark.createDataFrame([("1",), (" 2.5e1 ",), ("12d",), ("",), (None,)], "number string").createOrReplaceTempView("faulty_counts")
    found = checks.check_relations(spark, [
        checks.Checks("not_built", checks.NO_YEAR),
        checks.Checks("faulty_outflow", checks.NO_YEAR | checks.BAD_RATIO, ("destination", "year"), "faulty_flows", "total"),
        checks.Checks("faulty_counts", {"bad_count": checks.CHECKS[-1].rows["bad_count"]})]).collect()
    assert [tuple(r) for r in found] == [
        ("not_built", "null_year", None), ("faulty_outflow", "null_year", 2), ("faulty_outflow", "bad_ratio", 2),
        ("faulty_outflow", "repeated_key", 3), ("faulty_outflow", "lost_total", 1), ("faulty_counts", "bad_count", 3)]
