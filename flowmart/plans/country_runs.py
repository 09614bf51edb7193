"""Runs that bring stock and census together by country: yearly series, balances, estimates and the
comparison of a new stock release with the stored one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.operators import census, countries, series
from flowmart.plans import sheet_runs
from flowmart.plans.census_runs import current_lines
from flowmart.sources.tables import read_source, replaced_table

FIRST_YEAR, LAST_YEAR = 1990, 2024


def annual_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock of every origin and destination for each year, the years between reports interpolated."""
    stock = read_source(spark, tables_dir, "stock_long").where(
        F.col("total").isNotNull() & F.col("year").between(FIRST_YEAR, LAST_YEAR))
    return series.yearly(countries.flow_totals(stock), "total", ["origin", "destination"]).select(
        "origin", "destination", "year", "total", "reported")


def release_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the delivered stock sheets would change in the stored stock table, which stays as it is."""
    return countries.release_changes(read_source(spark, tables_dir, "stock_long"), sheet_runs.tidy_rows(spark, tables_dir))


def migration_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Immigrants, emigrants and their balance for each country and year."""
    return countries.migration_balance(read_source(spark, tables_dir, "stock_long"))


def migration_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People who moved between countries, estimated from the changes of stock between two reports."""
    return countries.estimated_flows(read_source(spark, tables_dir, "stock_long"))


def _sources(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (current_lines(spark, tables_dir), read_source(spark, tables_dir, "census_files"),
            read_source(spark, tables_dir, "stock_long"))


def census_stock_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One origin's census counts beside its stock, by destination and year."""
    return countries.census_against_stock(*_sources(spark, tables_dir))


def education_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One origin's stock split by education group with the shares of the census."""
    return countries.stock_by_education(*_sources(spark, tables_dir))


def profile_cube(spark: SparkSession, tables_dir: str, name: str = "census_profile") -> DataFrame:
    """Census counts by period, origin, education, sex and age group with all subtotals, as a table."""
    return replaced_table(census.profile_cube(current_lines(spark, tables_dir)), name)


def destination_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many origins, lines and valid counts each period has for every destination."""
    return census.destination_coverage(current_lines(spark, tables_dir), read_source(spark, tables_dir, "census_files"))


# ---- reference SQL --------------------------------------------------------

def _strip(e: str) -> str:
    return f"regexp_replace({e}, '^[\\s\\p{{Zs}}]+|[\\s\\p{{Zs}}]+$', '', 'g')"


def _name(e: str) -> str:
    return f"lower({_strip(e)})"


def _number(e: str) -> str:
    return (f"CASE WHEN regexp_full_match({_strip(e)}, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({_strip(e)} AS DOUBLE) END")


_FLOW_KEYS = f"{_name('destination')} AS destination, {_name('origin')} AS origin, year"
_KEYED = "destination IS NOT NULL AND origin IS NOT NULL AND year IS NOT NULL"

ANNUAL_SERIES_SQL = f"""
WITH v AS (SELECT {_FLOW_KEYS}, sum(total) AS total FROM stock_long
           WHERE {_KEYED} AND total IS NOT NULL AND year BETWEEN 1990 AND 2024 GROUP BY ALL),
ends AS (SELECT origin, destination, min(year) AS a, max(year) AS b FROM v GROUP BY ALL),
span AS (SELECT origin, destination, unnest(generate_series(a, b)) AS year FROM ends),
near AS (SELECT s.*, (SELECT max(year) FROM v WHERE v.origin = s.origin AND v.destination = s.destination AND v.year <= s.year) AS a,
                (SELECT min(year) FROM v WHERE v.origin = s.origin AND v.destination = s.destination AND v.year >= s.year) AS b
         FROM span s)
SELECT n.origin, n.destination, CAST(n.year AS INTEGER) AS year,
       CASE WHEN a = b THEN x.total ELSE x.total + (y.total - x.total) * (n.year - a) / (b - a) END AS total, a = b AS reported
FROM near n JOIN v x ON x.origin = n.origin AND x.destination = n.destination AND x.year = a
JOIN v y ON y.origin = n.origin AND y.destination = n.destination AND y.year = b
"""

RELEASE_CHECK_SQL = f"""
WITH release AS ({sheet_runs.TIDY_ROWS_SQL}),
old AS (SELECT {_FLOW_KEYS}, sum(total) AS old_total FROM stock_long WHERE {_KEYED} GROUP BY ALL),
new AS (SELECT {_FLOW_KEYS}, sum(total) AS new_total FROM release WHERE {_KEYED} GROUP BY ALL),
changes AS (
  SELECT coalesce(o.destination, n.destination) AS destination, coalesce(o.origin, n.origin) AS origin,
         coalesce(o.year, n.year) AS year,
         CASE WHEN o.year IS NULL THEN 'added' WHEN n.year IS NULL THEN 'removed'
              WHEN (old_total IS NULL) <> (new_total IS NULL)
                OR abs(new_total - old_total) > 1e-9 * greatest(abs(old_total), abs(new_total)) THEN 'changed' END AS change,
         old_total, new_total, new_total - old_total AS difference
  FROM old o FULL JOIN new n ON o.destination = n.destination AND o.origin = n.origin AND o.year = n.year)
SELECT * FROM changes WHERE change IS NOT NULL
"""

_COUNTRY_STOCK = f"""s AS (SELECT {_FLOW_KEYS}, total FROM stock_long
           WHERE {_KEYED} AND total IS NOT NULL AND {_strip('destination')} <> '' AND {_strip('origin')} <> ''
             AND coalesce({_number('destination_code')}, 0) < 900)"""

MIGRATION_BALANCE_SQL = f"""
WITH {_COUNTRY_STOCK},
i AS (SELECT destination AS country, year, sum(total) AS immigrants FROM s GROUP BY ALL),
e AS (SELECT origin AS country, year, sum(total) AS emigrants FROM s GROUP BY ALL)
SELECT country, year, immigrants, emigrants, immigrants - emigrants AS balance FROM i FULL JOIN e USING (country, year)
"""

MIGRATION_FLOWS_SQL = f"""
WITH {_COUNTRY_STOCK},
t AS (SELECT origin, destination, CAST(year AS INTEGER) AS year, sum(total) AS total FROM s
      WHERE origin <> destination GROUP BY ALL),
y AS (SELECT year AS from_year, lead(year) OVER (ORDER BY year) AS to_year FROM (SELECT DISTINCT year FROM t)),
abroad AS (SELECT a.origin, from_year, to_year, a.destination AS country, b.total - a.total AS change
           FROM y JOIN t a ON a.year = from_year
           JOIN t b ON b.year = to_year AND b.origin = a.origin AND b.destination = a.destination),
c AS (SELECT * FROM abroad UNION ALL
      SELECT origin, from_year, to_year, origin, -sum(change) FROM abroad GROUP BY ALL)
SELECT l.origin, l.from_year, l.to_year, l.country AS from_country, g.country AS to_country,
       -l.change * g.change / (SELECT sum(x.change) FROM c x WHERE x.change > 0 AND x.origin = l.origin
                                 AND x.from_year = l.from_year) AS migrants
FROM c l JOIN c g ON g.origin = l.origin AND g.from_year = l.from_year AND l.change < 0 AND g.change > 0
"""

_LINES = """latest AS (
  SELECT * FROM census_files
  QUALIFY row_number() OVER (PARTITION BY data_period, source_file ORDER BY delivered_at DESC, file_id DESC) = 1),
lines AS (SELECT r.*, l.data_period FROM census_rows r JOIN latest l USING (file_id))"""

_ONE_ORIGIN = f"""{_LINES},
counts AS (SELECT {_name('country')} AS destination, CAST(left(data_period, 4) AS INTEGER) AS year,
                  {_number('number')} AS n, {_name('edu_lfs')} AS level
           FROM lines WHERE {_name('coub')} = 'bra' AND {_strip('country')} <> ''
             AND regexp_full_match(left(data_period, 4), '[0-9]+')),
stock AS (SELECT {_name('destination')} AS destination, year, sum(total) AS stock_total FROM stock_long
          WHERE (contains(lower(origin), 'brazil') OR lower(origin_code) = 'bra') AND {_strip('destination')} <> ''
            AND CAST(year AS VARCHAR) IN (SELECT left(data_period, 4) FROM census_files) GROUP BY ALL)"""

CENSUS_STOCK_SQL = f"""
WITH {_ONE_ORIGIN}, census AS (SELECT destination, year, sum(n) AS census_total FROM counts GROUP BY ALL)
SELECT destination, year, census_total, stock_total, census_total - stock_total AS difference,
       census_total / nullif(stock_total, 0) AS ratio
FROM census FULL JOIN stock USING (destination, year)
"""

EDUCATION_ESTIMATE_SQL = f"""
WITH {_ONE_ORIGIN},
g AS (SELECT destination, year, level || ' education' AS education_group, sum(n) AS n
      FROM counts WHERE level IN ('high', 'medium', 'low') GROUP BY ALL),
shares AS (SELECT *, n / nullif(sum(n) OVER (PARTITION BY destination, year), 0) AS share FROM g)
SELECT destination, year, education_group, share, stock_total, share * stock_total AS estimate
FROM shares JOIN stock USING (destination, year) WHERE share IS NOT NULL AND stock_total IS NOT NULL
"""


def _label(e: str) -> str:
    return f"coalesce(nullif({_name(e)}, ''), 'unknown')"


PROFILE_CUBE_SQL = f"""
WITH {_LINES},
x AS (SELECT data_period, upper({_strip('coub')}) AS origin, {_label('edu_lfs')} AS education,
             CASE {_label('sex')} WHEN 'm' THEN 'male' WHEN 'f' THEN 'female' ELSE {_label('sex')} END AS sex,
             {_label('age_lfs')} AS age_group, {_number('number')} AS n FROM lines)
SELECT data_period, origin, education, sex, age_group, sum(n) AS total, count(*) AS lines
FROM x GROUP BY data_period, origin, CUBE (education, sex, age_group)
"""

DESTINATION_COVERAGE_SQL = f"""
WITH {_LINES},
x AS (SELECT data_period, {_name('country')} AS destination, nullif(upper({_strip('coub')}), '') AS origin,
             {_number('number')} IS NOT NULL AS valid FROM lines WHERE {_strip('country')} <> ''),
grid AS (SELECT * FROM (SELECT DISTINCT data_period FROM census_files), (SELECT DISTINCT destination FROM x))
SELECT g.data_period, g.destination, count(DISTINCT origin) AS origins, count(x.destination) AS lines,
       count(*) FILTER (valid) AS valid_lines, count(*) FILTER (valid) / nullif(count(x.destination), 0) AS valid_share
FROM grid g LEFT JOIN x ON x.data_period = g.data_period AND x.destination = g.destination GROUP BY ALL
"""
