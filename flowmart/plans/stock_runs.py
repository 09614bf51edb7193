"""Runs over the long stock table: staging, marts, reports and storage.

Each function takes a session and the folder holding the source tables
(`stock_long.parquet`), builds one lazy plan, stores or publishes what the
run is meant to keep, and returns the result as a DataFrame. Parameters
default to the focus origin of the published marts (name 'brazil', code
'bra'); pass others to report on any origin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.functions.text import strip_ws
from flowmart.operators import marts, quality, ranking, series, stock
from flowmart.sources.tables import publish_view, read_source, replaced_table, write_table


def _stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "stock_long")


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stock.stage_stock(_stock(spark, tables_dir))


def scan_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored stock table as it is: all columns and rows."""
    return _stock(spark, tables_dir)


def store_and_replace(spark: SparkSession, tables_dir: str, name: str = "stock_copy",
                      year: int = 2024) -> DataFrame:
    """Store the stock table under `name`, then replace it with only `year`'s rows.

    Reading the name back returns exactly the second version.
    """
    src = _stock(spark, tables_dir)
    write_table(src, name)
    return replaced_table(src.where(F.col("year") == year), name)


def publish_year_view(spark: SparkSession, tables_dir: str, name: str = "stock_of_year",
                      first_year: int = 2020, year: int = 2024) -> DataFrame:
    """Publish the stock of one year as a view, re-publish it for another, read it by name."""
    src = _stock(spark, tables_dir)
    publish_view(src.where(F.col("year") == first_year), name)
    publish_view(src.where(F.col("year") == year), name)
    return spark.table(name)


def stock_by_year(spark: SparkSession, tables_dir: str, name: str = "stock_by_year",
                  year: int = 2024) -> DataFrame:
    """Store the stock table partitioned by year and read one year back.

    The year filter prunes the read to that year's folder.
    """
    src = _stock(spark, tables_dir)
    path = write_table(src, name, partition_by=["year"])
    back = spark.read.schema(src.schema).parquet(path)
    return back.where(F.col("year") == year).select(*src.columns)


def origin_rows(spark: SparkSession, tables_dir: str, name: str = "brazil") -> DataFrame:
    """Stock rows of one origin, matched by name substring ignoring case."""
    return stock.filter_origin(_stock(spark, tables_dir), name)


def origin_or_code_rows(spark: SparkSession, tables_dir: str, name: str = "brazil",
                        code: str = "bra", year: int | None = 2024) -> DataFrame:
    """Stock rows of one origin by name substring or exact code, for one year."""
    return stock.filter_origin_or_code(_stock(spark, tables_dir), name, code, year)


def staged_stock_view(spark: SparkSession, tables_dir: str, view: str = "stg_stock") -> DataFrame:
    """Stage the stock table and publish it as a view."""
    return publish_view(_staged(spark, tables_dir), view)


def stock_with_clean_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows with all keys present and the names stripped."""
    return stock.clean_keys(_stock(spark, tables_dir))


def build_summary(spark: SparkSession, tables_dir: str, name: str = "summary") -> DataFrame:
    """Build the canonical summary from the stored stock table and store it."""
    return replaced_table(stock.canonical_summary(_stock(spark, tables_dir)), name)


def flow_features_table(spark: SparkSession, tables_dir: str, origin: str = "brazil",
                        name: str = "flow_features") -> DataFrame:
    """Store per-row sex ratios and differences for one origin's staged stock."""
    return replaced_table(marts.flow_features(_staged(spark, tables_dir), origin), name)


def outflow_by_destination_view(spark: SparkSession, tables_dir: str, origin: str = "brazil",
                                view: str = "outflow_by_destination") -> DataFrame:
    """Publish one origin's sex totals and ratios per destination and year."""
    return publish_view(marts.outflow_by_destination(_staged(spark, tables_dir), origin), view)


def outflow_by_year_view(spark: SparkSession, tables_dir: str, origin: str = "brazil",
                         view: str = "outflow_by_year") -> DataFrame:
    """Publish one origin's sex totals and ratios per year."""
    return publish_view(marts.outflow_by_year(_staged(spark, tables_dir), origin), view)


def sex_breakdown_view(spark: SparkSession, tables_dir: str,
                       view: str = "sex_breakdown") -> DataFrame:
    """Publish sex totals, row counts and ratios per data type and year."""
    return publish_view(marts.sex_breakdown(_staged(spark, tables_dir)), view)


def outflow_all_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sex totals and ratios per origin, destination and year, all origins at once."""
    return marts.outflow_by_destination_all_origins(_stock(spark, tables_dir))


def largest_flows(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    """The largest summary rows by total (the summary is the rows with a total)."""
    summary = _stock(spark, tables_dir).where(F.col("total").isNotNull())
    return ranking.top_flows(summary, limit)


def origin_top_destinations(spark: SparkSession, tables_dir: str, name: str = "brazil",
                            code: str = "bra", limit: int = 20) -> DataFrame:
    """One origin's top destinations by total summed over all years."""
    return ranking.top_destinations(_stock(spark, tables_dir), name, code, limit)


def origin_top_destinations_in_year(spark: SparkSession, tables_dir: str, name: str = "brazil",
                                    code: str = "bra", limit: int = 20,
                                    year: int = 2024) -> DataFrame:
    """One origin's top destinations in one year."""
    return ranking.top_destinations(_stock(spark, tables_dir), name, code, limit, year)


def top_destinations_every_origin(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The largest destinations of every origin at once."""
    return ranking.top_destinations_per_origin(_stock(spark, tables_dir), k)


def origin_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each origin's share of every destination's stock, per year."""
    return marts.origin_shares(_stock(spark, tables_dir))


def stock_quality(spark: SparkSession, tables_dir: str, name: str = "stock_quality") -> DataFrame:
    """Count stock rows failing each check and store the report."""
    return replaced_table(quality.stock_quality_report(_stock(spark, tables_dir)), name)


def destination_growth(spark: SparkSession, tables_dir: str, origin: str = "brazil") -> DataFrame:
    """One origin's stock growth per destination: destination totals, then the growth rule."""
    totals = (
        stock.filter_origin(_staged(spark, tables_dir), origin)
        .where(F.col("destination").isNotNull() & F.col("year").isNotNull())
        .groupBy("destination", "year")
        .agg(F.sum("total").alias("total_migrants"))
    )
    return series.with_growth(totals, "total_migrants", ["destination"], "year",
                              previous="previous_total", delta="delta", rate="growth_rate")


def growth_all_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock growth per (origin, destination) across years, for every origin at once.

    Names are normalised (origin stripped and lower-cased, destination
    stripped); totals are summed per year first, so each window partition is
    one origin-destination series of at most one row per year.
    """
    totals = (
        _staged(spark, tables_dir)
        .where(F.col("year").isNotNull())
        .groupBy(F.lower(strip_ws("origin")).alias("origin"),
                 strip_ws("destination").alias("destination"), "year")
        .agg(F.sum("total").alias("total_migrants"))
    )
    return series.with_growth(totals, "total_migrants", ["origin", "destination"], "year",
                              previous="previous_total", delta="delta", rate="growth_rate")


def outflow_report(spark: SparkSession, tables_dir: str, name: str = "brazil", code: str = "bra",
                   limit: int = 10, year: int | None = 2020) -> DataFrame:
    """The outflow run: rebuild and store the summary, then list the top destinations.

    With `year` the list is for that year and ends with a year column; without
    it every year is summed.
    """
    summary = build_summary(spark, tables_dir)
    return ranking.top_destinations(summary, name, code, limit, year)


# Reference SQL (DuckDB dialect, over the source tables registered as views by
# name) stating what each run above returns; the tests compare with it.
_STRIP = r"regexp_replace({0}, '^[\s\p{{Zs}}]+|[\s\p{{Zs}}]+$', '', 'g')"

SCAN_STOCK_SQL = "SELECT * FROM stock_long"

STOCK_OF_YEAR_SQL = "SELECT * FROM stock_long WHERE year = 2024"

ORIGIN_ROWS_SQL = "SELECT * FROM stock_long WHERE contains(lower(origin), 'brazil')"

ORIGIN_OR_CODE_ROWS_SQL = """
SELECT * FROM stock_long
WHERE year = 2024 AND (contains(lower(origin), 'brazil') OR lower(origin_code) = 'bra')
"""

STAGED_STOCK_SQL = """
SELECT destination, origin, destination_code, origin_code, CAST(year AS INTEGER) AS year,
       CAST(total AS DOUBLE) AS total, CAST(male AS DOUBLE) AS male,
       CAST(female AS DOUBLE) AS female, coverage, data_type
FROM stock_long WHERE destination IS NOT NULL AND origin IS NOT NULL
"""

CLEAN_KEYS_SQL = f"""
SELECT {_STRIP.format('destination')} AS destination, destination_code,
       {_STRIP.format('origin')} AS origin, origin_code, coverage, data_type, year,
       total, male, female, sheet_name
FROM stock_long
WHERE destination IS NOT NULL AND origin IS NOT NULL AND year IS NOT NULL
"""

SUMMARY_SQL = """
SELECT destination, destination_code, origin, origin_code, year, total, male, female
FROM stock_long WHERE total IS NOT NULL
"""

FLOW_FEATURES_SQL = """
SELECT destination, origin, destination_code, origin_code, year, total, male, female,
       coverage, data_type,
       CASE WHEN total IS NULL OR total = 0 THEN NULL ELSE male / total END AS male_ratio,
       CASE WHEN total IS NULL OR total = 0 THEN NULL ELSE female / total END AS female_ratio,
       CASE WHEN total IS NULL OR total = 0 THEN NULL ELSE male - female END AS sex_difference,
       CASE WHEN total IS NULL OR total = 0 THEN NULL ELSE (male - female) / total END
         AS sex_difference_ratio
FROM stock_long
WHERE destination IS NOT NULL AND origin IS NOT NULL AND contains(lower(origin), 'brazil')
"""

_SEX_TOTALS = """sum(total) AS total_migrants, sum(male) AS total_male,
       sum(female) AS total_female,
       sum(male) / nullif(sum(total), 0) AS male_ratio,
       sum(female) / nullif(sum(total), 0) AS female_ratio"""

OUTFLOW_BY_DESTINATION_SQL = f"""
SELECT destination, year, {_SEX_TOTALS}
FROM stock_long
WHERE destination IS NOT NULL AND origin IS NOT NULL AND contains(lower(origin), 'brazil')
GROUP BY destination, year
ORDER BY year NULLS LAST, total_migrants DESC NULLS LAST
"""

OUTFLOW_BY_YEAR_SQL = f"""
SELECT year, {_SEX_TOTALS}
FROM stock_long
WHERE destination IS NOT NULL AND origin IS NOT NULL AND contains(lower(origin), 'brazil')
GROUP BY year ORDER BY year NULLS LAST
"""

SEX_BREAKDOWN_SQL = """
SELECT year, total_migrants, total_male, total_female, row_count, male_ratio, female_ratio
FROM (
  SELECT coalesce(data_type, 'unknown') AS t, year, sum(total) AS total_migrants,
         sum(male) AS total_male, sum(female) AS total_female, count(*) AS row_count,
         sum(male) / nullif(sum(total), 0) AS male_ratio,
         sum(female) / nullif(sum(total), 0) AS female_ratio
  FROM stock_long WHERE destination IS NOT NULL AND origin IS NOT NULL
  GROUP BY 1, 2)
ORDER BY year NULLS LAST, total_migrants DESC NULLS LAST
"""

OUTFLOW_ALL_ORIGINS_SQL = f"""
SELECT lower({_STRIP.format('origin')}) AS origin, {_STRIP.format('destination')} AS destination,
       year, {_SEX_TOTALS}
FROM stock_long
WHERE destination IS NOT NULL AND origin IS NOT NULL AND year IS NOT NULL
GROUP BY 1, 2, 3
"""

TOP_FLOWS_SQL = """
SELECT destination, origin, year, total FROM stock_long WHERE total IS NOT NULL
ORDER BY total DESC, destination NULLS LAST, origin NULLS LAST, year NULLS LAST LIMIT 20
"""

_TOP_DEST = """
SELECT destination, destination_code, sum(total) AS total, sum(male) AS male,
       sum(female) AS female{year_col}
FROM stock_long
WHERE total IS NOT NULL AND (contains(lower(origin), 'brazil') OR lower(origin_code) = 'bra')
      {year_filter}
GROUP BY destination, destination_code
ORDER BY total DESC NULLS LAST, destination NULLS LAST, destination_code NULLS LAST
LIMIT {limit}
"""

TOP_DESTINATIONS_SQL = _TOP_DEST.format(year_col="", year_filter="", limit=20)
TOP_DESTINATIONS_IN_YEAR_SQL = _TOP_DEST.format(
    year_col=", CAST(2024 AS INTEGER) AS year", year_filter="AND year = 2024", limit=20)
OUTFLOW_REPORT_SQL = _TOP_DEST.format(
    year_col=", CAST(2020 AS INTEGER) AS year", year_filter="AND year = 2020", limit=10)

TOP_DESTINATIONS_PER_ORIGIN_SQL = f"""
SELECT origin, destination, total, CAST(rank AS INTEGER) AS rank FROM (
  SELECT origin, destination, total,
         row_number() OVER (PARTITION BY origin ORDER BY total DESC, destination) AS rank
  FROM (SELECT lower({_STRIP.format('origin')}) AS origin,
               {_STRIP.format('destination')} AS destination, sum(total) AS total
        FROM stock_long
        WHERE total IS NOT NULL AND destination IS NOT NULL AND origin IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 5
"""

ORIGIN_SHARES_SQL = f"""
WITH p AS (
  SELECT {_STRIP.format('destination')} AS destination, year,
         lower({_STRIP.format('origin')}) AS origin, sum(total) AS total
  FROM stock_long
  WHERE destination IS NOT NULL AND origin IS NOT NULL AND year IS NOT NULL
        AND total IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT destination, year, origin, total,
       sum(total) OVER (PARTITION BY destination, year) AS destination_total,
       total / nullif(sum(total) OVER (PARTITION BY destination, year), 0) AS share
FROM p
"""

STOCK_QUALITY_SQL = f"""
WITH c AS (
  SELECT count(*) AS all_rows,
         count(*) FILTER (WHERE destination IS NULL) AS null_destination,
         count(*) FILTER (WHERE origin IS NULL) AS null_origin,
         count(*) FILTER (WHERE year IS NULL) AS null_year,
         count(*) FILTER (WHERE total IS NULL) AS null_total,
         count(*) FILTER (WHERE total = 0) AS zero_total,
         count(*) FILTER (WHERE {_STRIP.format('destination')} = ''
                             OR {_STRIP.format('origin')} = '') AS blank_name,
         count(*) FILTER (WHERE {_STRIP.format('destination')} <> destination
                             OR {_STRIP.format('origin')} <> origin) AS padded_name,
         count(*) FILTER (WHERE male + female <> total) AS sex_mismatch,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_long)) AS repeated_row
  FROM stock_long)
SELECT check_name, CAST(rows AS BIGINT) AS rows FROM c
UNPIVOT (rows FOR check_name IN (all_rows, null_destination, null_origin, null_year,
         null_total, zero_total, blank_name, padded_name, repeated_row, sex_mismatch))
"""

GROWTH_ALL_ORIGINS_SQL = f"""
WITH t AS (
  SELECT lower({_STRIP.format('origin')}) AS origin, {_STRIP.format('destination')} AS destination,
         year, sum(total) AS total_migrants
  FROM stock_long
  WHERE destination IS NOT NULL AND origin IS NOT NULL AND year IS NOT NULL
  GROUP BY 1, 2, 3),
p AS (
  SELECT *, lag(total_migrants) OVER (PARTITION BY origin, destination ORDER BY year)
           AS previous_total
  FROM t)
SELECT origin, destination, year, total_migrants, previous_total,
       total_migrants - previous_total AS delta,
       (total_migrants - previous_total) / nullif(previous_total, 0) AS growth_rate
FROM p
"""

DESTINATION_GROWTH_SQL = """
WITH t AS (
  SELECT destination, year, sum(total) AS total_migrants FROM stock_long
  WHERE destination IS NOT NULL AND origin IS NOT NULL AND year IS NOT NULL
        AND contains(lower(origin), 'brazil')
  GROUP BY 1, 2),
p AS (
  SELECT *, lag(total_migrants) OVER (PARTITION BY destination ORDER BY year) AS previous_total
  FROM t)
SELECT destination, year, total_migrants, previous_total,
       total_migrants - previous_total AS delta,
       (total_migrants - previous_total) / nullif(previous_total, 0) AS growth_rate
FROM p
"""
