"""Build every raw, staging and mart relation in dependency order.

Raw relations are views over the two sources, staging relations are views
over the raw ones, and the marts are views (cheap, always current) or
stored tables (read often, worth materialising). Each relation is built only
after those it reads; when one fails, the relations that depend on it are
skipped and the others are still built. The run reports each relation with
its kind and row count (NULL when it was not built; the log has the reason).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.operators import marts
from flowmart.operators.census import CENSUS_COLUMNS, STAGED_NAMES, stage_census
from flowmart.operators.stock import stage_stock
from flowmart.sources.tables import publish_view, read_source, read_table, write_table


LOG = logging.getLogger(__name__)


@dataclass
class Relation:
    name: str
    kind: str  # 'view' or 'table'
    reads: list[str]
    build: Callable[[dict[str, DataFrame]], DataFrame]
    doc: str = field(default="")


def census_features_from_staged(staged: DataFrame,
                                patterns: tuple[str, ...] = ("bra", "brazil")) -> DataFrame:
    """Staged census rows of one origin (loose code match), under their raw names."""
    code = F.lower(F.col(STAGED_NAMES["coub"]))
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.coalesce(code.contains(p), F.lit(False))
    return staged.where(cond).select(
        *[F.col(STAGED_NAMES.get(c, c)).alias(c) for c in CENSUS_COLUMNS])


def relations(origin: str = "brazil") -> list[Relation]:
    """The relations of the marts build, each listed after those it reads."""
    return [
        Relation("raw_stock", "view", ["stock"], lambda r: r["stock"]),
        Relation("raw_census", "view", ["census"], lambda r: r["census"]),
        Relation("stg_stock", "view", ["raw_stock"], lambda r: stage_stock(r["raw_stock"])),
        Relation("stg_census", "view", ["raw_census"], lambda r: stage_census(r["raw_census"])),
        Relation("flow_features", "table", ["stg_stock"],
                 lambda r: marts.flow_features(r["stg_stock"], origin)),
        Relation("outflow_by_destination", "view", ["stg_stock"],
                 lambda r: marts.outflow_by_destination(r["stg_stock"], origin)),
        Relation("outflow_by_year", "view", ["stg_stock"],
                 lambda r: marts.outflow_by_year(r["stg_stock"], origin)),
        Relation("sex_breakdown", "view", ["stg_stock"],
                 lambda r: marts.sex_breakdown(r["stg_stock"])),
        Relation("census_features", "table", ["stg_census"],
                 lambda r: census_features_from_staged(r["stg_census"])),
    ]


def build_marts(spark: SparkSession, stock: DataFrame, census: DataFrame,
                origin: str = "brazil") -> DataFrame:
    """Publish the views, store the tables and report each relation's rows."""
    built: dict[str, DataFrame] = {"stock": stock, "census": census}
    report: list[tuple[str, str, int | None]] = []
    for rel in relations(origin):
        if any(dep not in built for dep in rel.reads):
            report.append((rel.name, rel.kind, None))
            continue
        try:
            df = rel.build(built)
            if rel.kind == "table":
                write_table(df, rel.name)
                out = read_table(spark, rel.name)
                out.createOrReplaceTempView(rel.name)
            else:
                out = publish_view(df, rel.name)
            built[rel.name] = out
            report.append((rel.name, rel.kind, out.count()))
        except Exception:
            LOG.exception("%s was not built", rel.name)
            report.append((rel.name, rel.kind, None))
    return spark.createDataFrame(report, "relation string, kind string, rows bigint")


def build_marts_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The marts build over the stock and census source tables in `tables_dir`."""
    return build_marts(spark, read_source(spark, tables_dir, "stock_long"),
                       read_source(spark, tables_dir, "census_rows"))
