"""Declared checks of the built staging and mart relations.

Each check counts the rows of one relation that fail it. All counts of a relation that look at single
rows are taken in one pass. Every check is reported, whether others fail or not; where a relation
couldn't be built or read, the count is NULL and the log has the reason.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.functions.numbers import is_decimal
from flowmart.operators.census import STAGED_NAMES
from flowmart.plans import census_runs, stock_runs
from flowmart.plans.marts_build import build_marts
from flowmart.sources.tables import read_source, replaced_table

LOG = logging.getLogger(__name__)
TOLERANCE = 1e-9
TOTAL = "total_migrants"


def _outside(ratio: str) -> Column:
    return (F.col(ratio) < 0) | (F.col(ratio) > 1 + TOLERANCE)


NO_YEAR = {"null_year": lambda: F.col("year").isNull()}
BAD_RATIO = {"bad_ratio": lambda: _outside("male_ratio") | _outside("female_ratio")}


@dataclass(frozen=True)
class Checks:
    """What must hold for one relation.

    `rows` names conditions that a row must not meet. No two rows may share the `key`, NULL being equal
    to NULL. The total must be that of the relation named in `total_of`, which has it in the column
    `total_in`."""

    relation: str
    rows: dict = field(default_factory=dict)
    key: tuple[str, ...] = ()
    total_of: str | None = None
    total_in: str = TOTAL


CHECKS = [
    Checks("stg_stock", NO_YEAR),
    Checks("flow_features", NO_YEAR | BAD_RATIO),
    Checks("outflow_by_destination", NO_YEAR | BAD_RATIO, ("destination", "year"), "flow_features", "total"),
    Checks("outflow_by_year", NO_YEAR | BAD_RATIO, ("year",), "flow_features", "total"),
    Checks("sex_breakdown", NO_YEAR | BAD_RATIO, (), "stg_stock", "total"),
    Checks("stg_census", {"bad_count": lambda: ~is_decimal(STAGED_NAMES["number"])}),
    Checks("census_features", {"bad_count": lambda: ~is_decimal("number")}),
]


def _counts(spark: SparkSession, checks: Checks) -> dict[str, int]:
    relation = spark.table(checks.relation)
    failures = relation.agg(*[F.count_if(failed()).alias(test) for test, failed in checks.rows.items()]).first().asDict()
    if checks.key:
        repeated = relation.groupBy(*checks.key).agg((F.count("*") - 1).alias("more"))
        failures["repeated_key"] = repeated.agg(F.coalesce(F.sum("more"), F.lit(0))).first()[0]
    if checks.total_of:
        found = relation.agg(F.coalesce(F.sum(TOTAL), F.lit(0.0))).first()[0]
        given = spark.table(checks.total_of).agg(F.coalesce(F.sum(checks.total_in), F.lit(0.0))).first()[0]
        failures["lost_total"] = int(abs(found - given) > TOLERANCE * abs(given))
    return failures


def check_relations(spark: SparkSession, checks: list[Checks] = CHECKS) -> DataFrame:
    """One row (relation, test, failures) for each check of relations that are published by name."""
    report: list[tuple[str, str, int | None]] = []
    for one in checks:
        tests = [*one.rows, *["repeated_key"] * bool(one.key), *["lost_total"] * bool(one.total_of)]
        try:
            counts = _counts(spark, one)
        except Exception:
            LOG.exception("%s could not be checked", one.relation)
            counts = {}
        report += [(one.relation, test, counts.get(test)) for test in tests]
    return spark.createDataFrame(report, "relation string, test string, failures bigint")


def checked_marts(spark: SparkSession, tables_dir: str, name: str = "marts_checks") -> DataFrame:
    """Build all relations from the source tables, check them and store the report."""
    build_marts(spark, read_source(spark, tables_dir, "stock_long"), read_source(spark, tables_dir, "census_rows"))
    return replaced_table(check_relations(spark), name)


_YEARLESS = "SELECT '{0}' AS relation, 'null_year' AS test, count(*) FILTER (year IS NULL) AS failures FROM {0}"
_RATIOS = ("SELECT '{0}', 'bad_ratio', count(*) FILTER (male_ratio NOT BETWEEN 0 AND 1 + 1e-9 "
           "OR female_ratio NOT BETWEEN 0 AND 1 + 1e-9) FROM {0}")
_KEYS = "SELECT '{0}', 'repeated_key', count(*) - (SELECT count(*) FROM (SELECT DISTINCT {1} FROM {0})) FROM {0}"
_TOTALS = ("SELECT '{0}', 'lost_total', CAST(abs(sum(total_migrants) - (SELECT sum(total) FROM {1})) "
           "> 1e-9 * abs((SELECT sum(total) FROM {1})) AS BIGINT) FROM {0}")
_COUNTS = ("SELECT '{0}', 'bad_count', count(*) FILTER (NOT coalesce(regexp_full_match(regexp_replace({1}, "
           "'^[\\s\\p{{Zs}}]+|[\\s\\p{{Zs}}]+$', '', 'g'), '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?'), false)) FROM {0}")
_MARTS = ("flow_features", "outflow_by_destination", "outflow_by_year", "sex_breakdown")
MARTS_CHECKS_SQL = (
    f"WITH stg_stock AS ({stock_runs.STAGED_STOCK_SQL}), flow_features AS ({stock_runs.FLOW_FEATURES_SQL}), "
    f"outflow_by_destination AS ({stock_runs.OUTFLOW_BY_DESTINATION_SQL}), "
    f"outflow_by_year AS ({stock_runs.OUTFLOW_BY_YEAR_SQL}), sex_breakdown AS ({stock_runs.SEX_BREAKDOWN_SQL}), "
    f"stg_census AS ({census_runs.STAGED_CENSUS_SQL}), census_features AS ({census_runs.ORIGIN_FEATURES_SQL}) "
    + " UNION ALL ".join([
        *[_YEARLESS.format(r) for r in ("stg_stock", *_MARTS)], *[_RATIOS.format(r) for r in _MARTS],
        _KEYS.format("outflow_by_destination", "destination, year"), _KEYS.format("outflow_by_year", "year"),
        _TOTALS.format("outflow_by_destination", "flow_features"), _TOTALS.format("outflow_by_year", "flow_features"),
        _TOTALS.format("sex_breakdown", "stg_stock"), _COUNTS.format("stg_census", "total_migrants"),
        _COUNTS.format("census_features", "number")]))
