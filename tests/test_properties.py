"""Properties checked on generated inputs, and plan shape checks."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowmart.functions.numbers import parse_decimal
from flowmart.functions.text import strip_ws
from flowmart.operators import census
from flowmart.plans import census_runs, stock_runs

_DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?")
_SPACES = [" ", "\t", " ", " ", "　", "\n"]

cells = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-.eEx ,NaA", max_size=8),
    st.builds(lambda pre, n, post: pre + n + post,
              st.sampled_from(["", " ", "\t", " "]),
              st.from_regex(_DECIMAL, fullmatch=True).filter(lambda s: len(s) < 12),
              st.sampled_from(["", " ", " "])),
)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _python_number(text):
    if text is None:
        return None
    s = text.strip()
    if not _DECIMAL.fullmatch(s):
        return None
    value = float(s)
    return None if value != value or value in (float("inf"), float("-inf")) else value


@SETTINGS
@given(st.lists(cells, min_size=1, max_size=40))
def test_parse_decimal_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.n for r in df.select("i", parse_decimal("v").alias("n")).collect()}
    for i, v in enumerate(values):
        expected = _python_number(v)
        assert (got[i] is None and expected is None) or got[i] == expected


@SETTINGS
@given(st.lists(st.builds(lambda a, b, c: a + b + c,
                          st.text(alphabet="".join(_SPACES), max_size=3),
                          st.text(alphabet="ab cé", max_size=5),
                          st.text(alphabet="".join(_SPACES), max_size=3)),
                min_size=1, max_size=30))
def test_strip_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.s for r in df.select("i", strip_ws("v").alias("s")).collect()}
    assert all(got[i] == v.strip() for i, v in enumerate(values))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None, ""]),
                          st.sampled_from(["1", "2.5", "", None, "x", " 3 ", "-4"])),
                min_size=1, max_size=40))
def test_sum_by_all_preserves_the_total(spark, rows):
    df = spark.createDataFrame(rows, "k string, number string")
    grouped = census.sum_by_all(df).agg(F.sum("total")).first()[0]
    direct = df.where(census.summable()).agg(F.sum(parse_decimal("number"))).first()[0]
    assert grouped == direct


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_run_without_python(spark, sf):
    for df in [stock_runs.outflow_by_destination_view(spark, sf),
               stock_runs.destination_growth(spark, sf),
               census_runs.origin_totals_by_period(spark, sf),
               census_runs.period_growth(spark, sf),
               census_runs.sums_by_all(spark, sf)]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf):
    plan = _plan(stock_runs.origin_or_code_rows(spark, sf))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2024)" in plan
    top = _plan(stock_runs.origin_top_destinations_in_year(spark, sf))
    read = re.search(r"FileScan parquet \[([^\]]*)\]", top).group(1)
    assert "coverage" not in read and "sheet_name" not in read and "year" in read
    assert "TakeOrderedAndProject" in top


def test_census_lines_join_deliveries_without_shuffling_lines(spark, sf):
    plan = _plan(census_runs.origin_totals_by_period(spark, sf))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
