"""Census runs against reference SQL; sketches against exact answers."""

from __future__ import annotations

import os

import pytest

from flowmart.operators import labels
from flowmart.plans import census_runs as c
from tests.conftest import assert_same_rows, data_root, duck, normalize

CASES = [
    (c.count_quarantine, c.COUNT_QUARANTINE_SQL),
    (c.origin_totals_by_period, c.ORIGIN_TOTALS_SQL),
    (c.period_growth, c.PERIOD_GROWTH_SQL),
    (c.sex_ratio_by_period, c.SEX_RATIO_SQL),
    (c.education_features, c.EDUCATION_FEATURES_SQL),
    (c.quality_report, c.QUALITY_REPORT_SQL),
    (c.schema_drift, c.SCHEMA_DRIFT_SQL),
    (c.late_deliveries, c.LATE_DELIVERIES_SQL),
    (c.staged_census_view, c.STAGED_CENSUS_SQL),
    (c.origin_features_table, c.ORIGIN_FEATURES_SQL),
    (c.sums_by_all, c.SUMS_BY_ALL_SQL),
    (c.grand_total, c.GRAND_TOTAL_SQL),
    (c.year_summary, c.YEAR_SUMMARY_SQL),
    (c.revision_history, c.REVISION_HISTORY_SQL),
    (c.cohort_change, c.COHORT_CHANGE_SQL),
    (c.harmonised_labels, c.HARMONISED_LABELS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, run, sql, scale):
    folder = os.path.join(data_root(), scale)
    assert_same_rows(run(spark, folder), sql, folder)


_EXACT_TUPLES = """
SELECT f.data_period, count(DISTINCT (coub, country, sex, edu_lfs, age_lfs, occupation)) AS d,
       count(*) AS lines
FROM census_rows r JOIN census_files f USING (file_id) GROUP BY 1
"""


def test_distinct_tuples_within_tolerance(spark, sf):
    exact = {p: (d, n) for p, d, n in duck(sf).execute(_EXACT_TUPLES).fetchall()}
    got = {r.data_period: r for r in c.distinct_tuples(spark, sf).collect()}
    assert set(got) == set(exact)
    for p, (d, n) in exact.items():
        assert got[p].lines == n
        assert abs(got[p].distinct_tuples - d) <= 0.05 * d


def test_quantiles_rank_error(spark, sf):
    con = duck(sf)
    got = {r.data_period: r for r in c.count_quantiles(spark, sf).collect()}
    num = c._num_sql("number")
    for period, row in got.items():
        vals = sorted(v for (v,) in con.execute(
            f"SELECT {num} FROM census_rows r JOIN census_files f USING (file_id) "
            f"WHERE data_period = ? AND {num} IS NOT NULL", [period]).fetchall())
        n = len(vals)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in vals
            lo = sum(1 for v in vals if v < value)
            hi = sum(1 for v in vals if v <= value)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_destinations(spark, sf):
    num = c._num_sql("number")
    strip = c._strip_sql("country")
    rows = duck(sf).execute(
        f"SELECT {strip} AS d, sum(v) FROM (SELECT country, {num} AS v FROM census_rows "
        f"WHERE upper({c._strip_sql('coub')}) = 'BRA') WHERE v >= 0 AND {strip} IS NOT NULL "
        "GROUP BY 1").fetchall()
    total = sum(v for _, v in rows)
    exact = {d: v for d, v in rows}
    got = {r.destination: r.total for r in c.heavy_destinations(spark, sf).collect()}
    for d, v in exact.items():
        if v / total >= 0.03:
            assert d in got and abs(got[d] - v) <= 0.02 * v
        if v / total < 0.01:
            assert d not in got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_education_all_origins(spark, scale):
    folder = os.path.join(data_root(), scale)
    assert_same_rows(c.education_features_every_origin(spark, folder),
                     c.EDUCATION_ALL_ORIGINS_SQL, folder)
    brazil = {(r.data_period, r.education_group): r.total_migrants
              for r in c.education_features_every_origin(spark, folder).collect()
              if r.origin == "BRA"}
    single = {(r.data_period, r.education_group): r.total_migrants
              for r in c.education_features(spark, folder).collect()}
    assert brazil == single


def test_quarantine_and_counted_lines_partition_current_lines(spark, sf):
    from flowmart.sources.tables import read_table
    quarantined = c.count_quarantine(spark, sf).count()
    counted = read_table(spark, "census_counted").count()
    assert quarantined + counted == c.current_lines(spark, sf).count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_period_coverage(spark, scale):
    folder = os.path.join(data_root(), scale)
    assert_same_rows(c.period_coverage(spark, folder), c.PERIOD_COVERAGE_SQL, folder)


def test_labels_take_their_usual_spelling(spark):
    given = spark.createDataFrame(
        [("High", "x"), (" High\t", "X"), ("high", None), ("HIGH", " "), ("low", "y"), ("Low", "Y "), (None, "F"), ("", "Female")],
        "level string, mark string")
    changes = labels.respellings(given, ["level", "mark"])
    assert sorted(map(tuple, changes.collect())) == [
        ("level", " High\t", "High", 1), ("level", "HIGH", "High", 1), ("level", "high", "High", 1),
        ("level", "low", "Low", 1), ("mark", " ", "", 1), ("mark", "Y ", "Y", 1), ("mark", "x", "X", 1), ("mark", "y", "Y", 1)]
    found = labels.respelt(given, changes)
    assert normalize(map(tuple, found.collect())) == normalize([
        ("High", "X"), ("High", "X"), ("High", None), ("High", ""), ("Low", "Y"), ("Low", "Y"), (None, "F"), ("", "Female")])
    assert labels.respellings(found, ["level", "mark"]).count() == 0
