"""Runs over the census: delivered lines (`census_rows`) and the delivery log
(`census_files`).

Most reports use only the latest delivery of each file; the quality report
and the sketches look at every delivery. Reports that the census team keeps
are stored as tables under the store root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.functions.numbers import is_decimal
from flowmart.operators import census, deliveries, labels, quality, series, sketches
from flowmart.sources.tables import publish_view, read_source, read_table, replaced_table, write_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "census_rows")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_source(spark, tables_dir, "census_files")


def current_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the latest delivery of each file, with period and file name."""
    return census.with_delivery(_lines(spark, tables_dir), _files(spark, tables_dir))


def all_delivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every delivery, with period and file name."""
    return census.with_delivery(_lines(spark, tables_dir), _files(spark, tables_dir),
                                latest_only=False)


def count_quarantine(spark: SparkSession, tables_dir: str,
                     name: str = "census_count_quarantine",
                     valid_name: str = "census_counted") -> DataFrame:
    """Split current lines: set aside those whose count is missing, negative or
    not a number (with the reason) and store the valid lines as the counted
    census table. Returns the quarantine."""
    lines = current_lines(spark, tables_dir)
    write_table(quality.census_count_quarantine(lines), name)
    write_table(lines.where(quality.count_reason(F.col("number")).isNull()), valid_name)
    return read_table(spark, name)


def origin_totals_by_period(spark: SparkSession, tables_dir: str, origin: str = "BRA") -> DataFrame:
    """One origin code's census counts per period and destination (current lines)."""
    return census.origin_totals_by_period(current_lines(spark, tables_dir), origin)


def period_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Growth of census counts from period to period, for every origin code."""
    totals = (
        current_lines(spark, tables_dir)
        .withColumn("origin", census.norm_code("coub"))
        .where(F.col("origin").isNotNull())
        .groupBy("origin", "data_period")
        .agg(F.sum(census.count_value()).alias("total"))
    )
    return series.with_growth(totals, "total", ["origin"], "data_period",
                              previous="previous_total", delta="delta", rate="growth_rate")


def sex_ratio_by_period(spark: SparkSession, tables_dir: str, origin: str = "BRA") -> DataFrame:
    """One origin code's counts by sex and sex ratios per period (current lines)."""
    return census.sex_ratio_by_period(current_lines(spark, tables_dir), origin)


def quality_report(spark: SparkSession, tables_dir: str, name: str = "census_quality") -> DataFrame:
    """Count census lines failing each check per period (all deliveries); store the report."""
    report = quality.census_quality_report(_lines(spark, tables_dir), _files(spark, tables_dir),
                                           census.CENSUS_COLUMNS)
    return replaced_table(report, name)


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each period's current files that carry each column, to catch schema drift."""
    return deliveries.schema_drift(_files(spark, tables_dir))


def late_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that arrived after a later period's, and re-deliveries."""
    return deliveries.late_deliveries(_files(spark, tables_dir))


def education_features(spark: SparkSession, tables_dir: str, origin: str = "BRA",
                       name: str = "education_features") -> DataFrame:
    """Build and store the education feature table from current census lines."""
    return replaced_table(census.education_features(current_lines(spark, tables_dir), origin), name)


def education_features_every_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Education features of every origin code from current census lines."""
    return census.education_features_all_origins(current_lines(spark, tables_dir))


def period_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period and origin code: files mentioning the origin, lines, lines with a valid count.

    Over current lines; origin is coub stripped and upper-cased (NULL its own
    group). Lines are first reduced to one row per (period, origin, file)
    with partial sums, so the distinct-file count never holds raw lines.
    """
    per_file = (
        current_lines(spark, tables_dir)
        .groupBy("data_period", census.norm_code("coub").alias("origin"), "file_id")
        .agg(F.count(F.lit(1)).alias("lines"),
             F.count(F.when(is_decimal("number"), 1)).alias("valid_lines"))
    )
    return per_file.groupBy("data_period", "origin").agg(
        F.count(F.lit(1)).alias("files"), F.sum("lines").cast("long").alias("lines"),
        F.sum("valid_lines").cast("long").alias("valid_lines"))


def revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each delivery changed the census total of its period."""
    return census.revision_history(_lines(spark, tables_dir), _files(spark, tables_dir))


def cohort_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Migrants of each birth cohort from one census to the next (current lines)."""
    return census.cohort_change(current_lines(spark, tables_dir))


def harmonised_labels(spark: SparkSession, tables_dir: str, name: str = "census_harmonised",
                      changes_name: str = "census_respellings") -> DataFrame:
    """Store the current lines with one spelling for each label, and the list of replaced spellings."""
    lines = current_lines(spark, tables_dir).select("file_id", *census.CENSUS_COLUMNS)
    texts = [c for c in census.CENSUS_COLUMNS if c != "number"]
    changes = replaced_table(labels.respellings(lines, texts), changes_name)
    return replaced_table(labels.respelt(lines, changes), name)


def staged_census_view(spark: SparkSession, tables_dir: str, view: str = "stg_census") -> DataFrame:
    """Stage the census lines and publish them as a view."""
    return publish_view(census.stage_census(_lines(spark, tables_dir)), view)


def origin_features_table(spark: SparkSession, tables_dir: str,
                          name: str = "census_features") -> DataFrame:
    """Store the census lines of one origin matched loosely by code, raw names kept."""
    return replaced_table(census.census_features(_lines(spark, tables_dir)), name)


def sums_by_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts summed over every combination of the delivery and the other 34 columns."""
    lines = _lines(spark, tables_dir).select("file_id", *census.CENSUS_COLUMNS)
    return census.sum_by_all(lines)


def grand_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grand total of the census counts (the count column alone)."""
    return census.sum_by_all(_lines(spark, tables_dir).select("number"))


def year_summary(spark: SparkSession, tables_dir: str, name: str = "year_summary",
                 quarantine_name: str = "year_summary_quarantine") -> DataFrame:
    """The year-summary run: quarantine bad counts, sum the rest by every other column."""
    lines = current_lines(spark, tables_dir)
    bad = lines.where(~census.summable())
    write_table(bad.select("file_id", "data_period", "source_file", "number"), quarantine_name)
    keys = [c for c in census.CENSUS_COLUMNS if c != "number"] + ["data_period", "source_file"]
    return replaced_table(census.sum_by_all(lines.select(*keys, "number")), name)


def distinct_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct dimension tuples and exact line counts per period."""
    return sketches.distinct_tuples_by_period(all_delivered_lines(spark, tables_dir))


def count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of valid counts per period."""
    return sketches.count_quantiles(all_delivered_lines(spark, tables_dir))


def heavy_destinations(spark: SparkSession, tables_dir: str, origin: str = "BRA") -> DataFrame:
    """Destinations holding a large share of one origin's counted migrants."""
    return sketches.top_destinations_by_share(_lines(spark, tables_dir), origin)


# Reference SQL (DuckDB dialect, over the source tables registered as views by
# name) stating what the runs above return.
def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\s\\p{{Zs}}]+|[\\s\\p{{Zs}}]+$', '', 'g')"


def _is_num_sql(expr: str) -> str:
    return (f"coalesce(regexp_full_match({_strip_sql(expr)}, "
            f"'[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?'), false)")


def _num_sql(expr: str) -> str:
    return f"CASE WHEN {_is_num_sql(expr)} THEN TRY_CAST({_strip_sql(expr)} AS DOUBLE) END"

_COLS = ", ".join(census.CENSUS_COLUMNS)

_CURRENT = """
WITH latest AS (
  SELECT file_id, data_period, source_file FROM (
    SELECT *, row_number() OVER (PARTITION BY data_period, source_file
                                 ORDER BY delivered_at DESC, file_id DESC) AS pick
    FROM census_files) WHERE pick = 1),
cur AS (SELECT r.*, l.data_period, l.source_file FROM census_rows r JOIN latest l USING (file_id))
"""

COUNT_QUARANTINE_SQL = _CURRENT + f"""
SELECT file_id, data_period, source_file, number,
       CASE WHEN number IS NULL OR {_strip_sql('number')} = '' THEN 'missing'
            WHEN NOT {_is_num_sql('number')} THEN 'not_numeric'
            ELSE 'negative' END AS reason
FROM cur
WHERE number IS NULL OR {_strip_sql('number')} = '' OR NOT {_is_num_sql('number')}
   OR {_num_sql('number')} < 0
"""

ORIGIN_TOTALS_SQL = _CURRENT + f"""
SELECT data_period, {_strip_sql('country')} AS destination,
       sum({_num_sql('number')}) AS total, count(*) AS lines
FROM cur WHERE upper({_strip_sql('coub')}) = 'BRA'
GROUP BY 1, 2
"""

PERIOD_GROWTH_SQL = _CURRENT + f""",
t AS (SELECT upper({_strip_sql('coub')}) AS origin, data_period,
             sum({_num_sql('number')}) AS total
      FROM cur WHERE coub IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, lag(total) OVER (PARTITION BY origin ORDER BY data_period) AS previous_total
      FROM t)
SELECT origin, data_period, total, previous_total, total - previous_total AS delta,
       (total - previous_total) / nullif(previous_total, 0) AS growth_rate
FROM p
"""

_SEX = f"lower({_strip_sql('sex')})"
SEX_RATIO_SQL = _CURRENT + f"""
SELECT data_period, sum(v) AS total,
       sum(CASE WHEN s IN ('male', 'm') THEN v END) AS male,
       sum(CASE WHEN s IN ('female', 'f') THEN v END) AS female,
       sum(CASE WHEN s IN ('male', 'm') THEN v END) / nullif(sum(v), 0) AS male_ratio,
       sum(CASE WHEN s IN ('female', 'f') THEN v END) / nullif(sum(v), 0) AS female_ratio
FROM (SELECT data_period, {_num_sql('number')} AS v, {_SEX} AS s FROM cur
      WHERE upper({_strip_sql('coub')}) = 'BRA')
GROUP BY 1
"""

EDUCATION_FEATURES_SQL = _CURRENT + f"""
SELECT data_period, g AS education_group, sum(v) AS total_migrants,
       sum(CASE WHEN s IN ('male', 'm') THEN v END) AS total_male,
       sum(CASE WHEN s IN ('female', 'f') THEN v END) AS total_female,
       count(*) AS row_count,
       sum(CASE WHEN s IN ('male', 'm') THEN v END) / nullif(sum(v), 0) AS male_ratio,
       sum(CASE WHEN s IN ('female', 'f') THEN v END) / nullif(sum(v), 0) AS female_ratio
FROM (SELECT data_period, {_num_sql('number')} AS v, {_SEX} AS s,
             CASE lower({_strip_sql('edu_lfs')}) WHEN 'high' THEN 'high education'
               WHEN 'medium' THEN 'medium education' WHEN 'low' THEN 'low education' END AS g
      FROM cur WHERE upper({_strip_sql('coub')}) = 'BRA')
WHERE g IS NOT NULL
GROUP BY 1, 2
"""

EDUCATION_ALL_ORIGINS_SQL = _CURRENT + f"""
SELECT o AS origin, data_period, g AS education_group, sum(v) AS total_migrants,
       sum(CASE WHEN s IN ('male', 'm') THEN v END) AS total_male,
       sum(CASE WHEN s IN ('female', 'f') THEN v END) AS total_female,
       count(*) AS row_count,
       sum(CASE WHEN s IN ('male', 'm') THEN v END) / nullif(sum(v), 0) AS male_ratio,
       sum(CASE WHEN s IN ('female', 'f') THEN v END) / nullif(sum(v), 0) AS female_ratio
FROM (SELECT upper({_strip_sql('coub')}) AS o, data_period, {_num_sql('number')} AS v, {_SEX} AS s,
             CASE lower({_strip_sql('edu_lfs')}) WHEN 'high' THEN 'high education'
               WHEN 'medium' THEN 'medium education' WHEN 'low' THEN 'low education' END AS g
      FROM cur)
WHERE g IS NOT NULL AND o IS NOT NULL
GROUP BY 1, 2, 3
"""

PERIOD_COVERAGE_SQL = _CURRENT + f"""
SELECT data_period, upper({_strip_sql('coub')}) AS origin, count(DISTINCT file_id) AS files,
       count(*) AS lines, count(*) FILTER (WHERE {_is_num_sql('number')}) AS valid_lines
FROM cur GROUP BY 1, 2
"""

QUALITY_REPORT_SQL = f"""
WITH latest AS (
  SELECT file_id FROM (
    SELECT *, row_number() OVER (PARTITION BY data_period, source_file
                                 ORDER BY delivered_at DESC, file_id DESC) AS pick
    FROM census_files) WHERE pick = 1),
l AS (SELECT r.*, f.data_period, r.file_id IN (SELECT file_id FROM latest) AS is_latest
      FROM census_rows r JOIN census_files f USING (file_id)),
d AS (SELECT data_period, count(*) AS n FROM (SELECT DISTINCT file_id, {_COLS}, data_period FROM l)
      GROUP BY 1),
c AS (
  SELECT data_period, count(*) AS all_lines,
         count(*) FILTER (WHERE number IS NULL) AS null_count,
         count(*) FILTER (WHERE number IS NOT NULL AND {_strip_sql('number')} = '') AS blank_count,
         count(*) FILTER (WHERE number IS NOT NULL AND {_strip_sql('number')} <> ''
                          AND NOT {_is_num_sql('number')}) AS bad_count,
         count(*) FILTER (WHERE {_num_sql('number')} < 0) AS negative_count,
         count(*) FILTER (WHERE coub IS NULL) AS null_origin,
         count(*) FILTER (WHERE {_strip_sql('coub')} <> coub) AS padded_origin,
         count(*) FILTER (WHERE NOT is_latest) AS superseded
  FROM l GROUP BY 1),
w AS (SELECT c.*, c.all_lines - d.n AS repeated_line FROM c JOIN d USING (data_period))
SELECT data_period, check_name, CAST(rows AS BIGINT) AS rows FROM w
UNPIVOT (rows FOR check_name IN (all_lines, null_count, blank_count, bad_count, negative_count,
         null_origin, padded_origin, repeated_line, superseded))
"""

SCHEMA_DRIFT_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY data_period, source_file
                                 ORDER BY delivered_at DESC, file_id DESC) AS pick
    FROM census_files) WHERE pick = 1),
cols AS (SELECT DISTINCT data_period, file_id, lower({_strip_sql('c')}) AS column_name
         FROM (SELECT data_period, file_id, unnest(string_split(header, ',')) AS c FROM latest)),
names AS (SELECT DISTINCT column_name FROM cols),
periods AS (SELECT data_period, count(*) AS files FROM latest GROUP BY 1)
SELECT p.data_period, n.column_name, p.files,
       (SELECT count(*) FROM cols c WHERE c.data_period = p.data_period
                                     AND c.column_name = n.column_name) AS files_with,
       (SELECT count(*) FROM cols c WHERE c.data_period = p.data_period
                                     AND c.column_name = n.column_name) / p.files AS share
FROM periods p, names n
"""

LATE_DELIVERIES_SQL = """
SELECT f.file_id, f.data_period, f.source_file, f.delivered_at,
       EXISTS (SELECT 1 FROM census_files g WHERE g.data_period > f.data_period
                                             AND g.delivered_at < f.delivered_at) AS late,
       EXISTS (SELECT 1 FROM census_files g WHERE g.data_period = f.data_period
                 AND g.source_file = f.source_file AND g.delivered_at < f.delivered_at)
         AS redelivery
FROM census_files f
WHERE EXISTS (SELECT 1 FROM census_files g WHERE g.data_period > f.data_period
                                             AND g.delivered_at < f.delivered_at)
   OR EXISTS (SELECT 1 FROM census_files g WHERE g.data_period = f.data_period
                 AND g.source_file = f.source_file AND g.delivered_at < f.delivered_at)
"""

STAGED_CENSUS_SQL = "SELECT " + ", ".join(
    f"{c} AS {census.STAGED_NAMES.get(c, c)}" for c in census.CENSUS_COLUMNS
) + " FROM census_rows WHERE number IS NOT NULL"

ORIGIN_FEATURES_SQL = f"""
SELECT {_COLS} FROM census_rows
WHERE number IS NOT NULL AND (contains(lower(coub), 'bra') OR contains(lower(coub), 'brazil'))
"""

_OTHER = ", ".join(c for c in census.CENSUS_COLUMNS if c != "number")
_SUMMABLE = f"(number IS NULL OR {_strip_sql('number')} = '' OR {_is_num_sql('number')})"

SUMS_BY_ALL_SQL = f"""
SELECT file_id, {_OTHER}, sum({_num_sql('number')}) AS total
FROM census_rows WHERE {_SUMMABLE}
GROUP BY ALL
"""

GRAND_TOTAL_SQL = f"SELECT sum({_num_sql('number')}) AS total FROM census_rows WHERE {_SUMMABLE}"

YEAR_SUMMARY_SQL = _CURRENT + f"""
SELECT {_OTHER}, data_period, source_file, sum({_num_sql('number')}) AS total
FROM cur WHERE {_SUMMABLE}
GROUP BY ALL
"""

REVISION_HISTORY_SQL = f"""
WITH own AS (SELECT file_id, sum({_num_sql('number')}) AS own FROM census_rows GROUP BY 1),
f AS (SELECT c.*, coalesce(own, 0) AS own FROM census_files c LEFT JOIN own USING (file_id)),
r AS (SELECT *, lag(file_id) OVER (PARTITION BY data_period, source_file ORDER BY delivered_at, file_id) AS replaced FROM f)
SELECT r.file_id, r.data_period, r.delivered_at, r.replaced, r.own - coalesce(p.own, 0) AS change,
       (SELECT sum(own) FROM (
          SELECT own FROM f WHERE f.data_period = r.data_period AND (f.delivered_at, f.file_id) <= (r.delivered_at, r.file_id)
          QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY delivered_at DESC, file_id DESC) = 1)) AS period_total
FROM r LEFT JOIN f p ON p.file_id = r.replaced
"""

COHORT_CHANGE_SQL = _CURRENT + f""",
x AS (SELECT upper({_strip_sql('coub')}) AS origin, lower({_strip_sql('country')}) AS destination,
             CAST(left(data_period, 4) AS INTEGER) AS year, string_split({_strip_sql('age_cen')}, '-') AS ages,
             {_num_sql('number')} AS n
      FROM cur WHERE regexp_full_match(left(data_period, 4), '[0-9]{{4}}') AND {_strip_sql('coub')} <> ''
        AND {_strip_sql('country')} <> '' AND regexp_full_match({_strip_sql('age_cen')}, '[0-9]+-[0-9]+')),
t AS (SELECT origin, destination, year - CAST(ages[1] AS INTEGER) AS cohort, year, sum(n) AS total
      FROM x WHERE CAST(ages[2] AS INTEGER) - CAST(ages[1] AS INTEGER) = 4 GROUP BY ALL)
SELECT t.*, p.total AS previous_total, t.total - p.total AS change
FROM t LEFT JOIN t p ON p.origin = t.origin AND p.destination = t.destination AND p.cohort = t.cohort AND p.year = t.year - 5
"""


def _usual_sql(column: str) -> str:
    return f"""{column}_usual AS (
  SELECT lower(s) AS label, s FROM (SELECT {_strip_sql(column)} AS s, count(*) AS n FROM cur WHERE {column} IS NOT NULL GROUP BY 1)
  QUALIFY row_number() OVER (PARTITION BY lower(s) ORDER BY n DESC, s) = 1)"""


_TEXTS = [c for c in census.CENSUS_COLUMNS if c != "number"]
HARMONISED_LABELS_SQL = (
    _CURRENT + "," + ",\n".join(map(_usual_sql, _TEXTS)) + "\nSELECT cur.file_id, "
    + ", ".join("cur.number" if c == "number" else f"{c}_usual.s AS {c}" for c in census.CENSUS_COLUMNS) + " FROM cur\n"
    + "\n".join(f"LEFT JOIN {c}_usual ON {c}_usual.label = lower({_strip_sql('cur.' + c)})" for c in _TEXTS))
