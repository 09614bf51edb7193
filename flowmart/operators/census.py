"""Census operators: deliveries, staging, marts and summaries.

Census lines arrive as files; one file (a *delivery*) can be re-delivered
later under the same period folder and name, and then replaces the earlier
rows. `latest_deliveries` picks one delivery per file from the delivery log,
which has one row per file, so the window runs over files, never lines. The
lines are then joined to that small table. Its byte size is measured first
(`flowmart.operators.joins.broadcast_if_small`): under the limit it is
broadcast and the lines are never shuffled for the join; above it the join
shuffles and adaptive execution splits skewed partitions (one file may hold a
third of all lines).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmart.functions.numbers import is_blank, is_decimal, parse_decimal, safe_ratio
from flowmart.functions.text import contains_ci, norm_code, sex_of, strip_ws
from flowmart.operators.joins import broadcast_if_small, is_small
from flowmart.session import checkpoint_root

# The census columns, in the order of the published census table.
CENSUS_COLUMNS = [
    "country", "coub", "fborn", "edu_lfs", "edu_cen", "age_lfs", "age_cen", "nat",
    "number", "reg_oecd", "reg_regions", "sex", "dos_lfs", "dos_cen", "lfs_lfs",
    "occupation", "sector", "field_edu", "national", "nationality", "age",
    "edu_detailed", "birth", "oecd", "oecdb", "source", "regionb", "recent", "lfs",
    "occ_08", "occ_1d", "occ_other", "occ_88", "skill_occ", "overqualified",
]

# Readable names for coded census columns (columns not listed keep their name).
STAGED_NAMES = {
    "country": "destination_country",
    "coub": "origin_country_code",
    "fborn": "birth_country_code",
    "edu_lfs": "education_level",
    "edu_cen": "education_detail",
    "age_lfs": "age_group",
    "age_cen": "age_detail",
    "nat": "nationality_code",
    "number": "total_migrants",
    "reg_oecd": "oecd_region",
    "reg_regions": "region",
    "dos_lfs": "demo_lfs",
    "dos_cen": "demo_cen",
    "lfs_lfs": "labor_force_status",
    "field_edu": "field_of_education",
    "national": "national_flag",
    "edu_detailed": "education_detailed",
    "birth": "birth_place",
    "oecd": "oecd_indicator",
    "oecdb": "oecd_secondary",
    "regionb": "region_b",
    "recent": "recent_migrant",
    "lfs": "lfs_code",
    "skill_occ": "skill_occupation",
}

# Education labels as recorded, and the group each one stands for.
EDUCATION_GROUPS = {"high": "high education", "medium": "medium education",
                    "low": "low education"}

FILE_KEY = ["data_period", "source_file"]


def latest_deliveries(files: DataFrame) -> DataFrame:
    """One delivery per (data_period, source_file): the largest delivered_at, then file_id."""
    w = Window.partitionBy(*FILE_KEY).orderBy(F.col("delivered_at").desc(),
                                              F.col("file_id").desc())
    return (files.withColumn("_pick", F.row_number().over(w))
            .where(F.col("_pick") == 1).drop("_pick"))


def with_delivery(lines: DataFrame, files: DataFrame, latest_only: bool = True,
                  columns: tuple[str, ...] = ("data_period", "source_file")) -> DataFrame:
    """Attach delivery columns to census lines; with `latest_only`, drop superseded lines."""
    chosen = latest_deliveries(files) if latest_only else files
    return lines.join(broadcast_if_small(chosen.select("file_id", *columns)), "file_id")


def count_value(number: Column | str = "number") -> Column:
    """The count written in a line, or NULL when it is not a number."""
    return parse_decimal(number)


def stage_census(lines: DataFrame) -> DataFrame:
    """Lines with a count (any text, even ''), coded columns renamed, provenance dropped."""
    return lines.where(F.col("number").isNotNull()).select(
        *[F.col(c).alias(STAGED_NAMES.get(c, c)) for c in CENSUS_COLUMNS])


def census_features(lines: DataFrame, patterns: tuple[str, ...] = ("bra", "brazil")) -> DataFrame:
    """Lines of one origin matched loosely: lower-cased coub contains any pattern."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | F.coalesce(contains_ci("coub", p), F.lit(False))
    return lines.where(F.col("number").isNotNull() & cond).select(*CENSUS_COLUMNS)


def origin_lines(lines: DataFrame, origin: str = "BRA") -> DataFrame:
    """Lines whose coub, stripped and upper-cased, equals `origin`."""
    return lines.where(norm_code("coub") == origin.upper())


def origin_totals_by_period(lines: DataFrame, origin: str = "BRA") -> DataFrame:
    """Per period and destination: summed counts and line count for one origin code."""
    return (
        origin_lines(lines, origin)
        .groupBy("data_period", strip_ws("country").alias("destination"))
        .agg(F.sum(count_value()).alias("total"), F.count(F.lit(1)).alias("lines"))
    )


def _sex_sums(total_name: str, male_name: str, female_name: str) -> list[Column]:
    value = count_value()
    sex = sex_of("sex")
    return [
        F.sum(value).alias(total_name),
        F.sum(F.when(sex == "male", value)).alias(male_name),
        F.sum(F.when(sex == "female", value)).alias(female_name),
    ]


def sex_ratio_by_period(lines: DataFrame, origin: str = "BRA") -> DataFrame:
    """Per period: one origin's counts in total and by sex, with sex ratios."""
    agg = origin_lines(lines, origin).groupBy("data_period").agg(
        *_sex_sums("total", "male", "female"))
    return agg.withColumns({
        "male_ratio": safe_ratio(F.col("male"), F.col("total")),
        "female_ratio": safe_ratio(F.col("female"), F.col("total")),
    })


def education_group(col: Column | str = "edu_lfs") -> Column:
    """Education group of a line's level label, or NULL for other labels."""
    level = F.lower(strip_ws(col))
    expr = None
    for label, group in EDUCATION_GROUPS.items():
        expr = (F.when(level == label, F.lit(group)) if expr is None
                else expr.when(level == label, F.lit(group)))
    return expr


def education_features(lines: DataFrame, origin: str = "BRA") -> DataFrame:
    """One origin's sex totals, row counts and ratios per period and education group."""
    agg = (
        origin_lines(lines, origin)
        .withColumn("education_group", education_group())
        .where(F.col("education_group").isNotNull())
        .groupBy("data_period", "education_group")
        .agg(*_sex_sums("total_migrants", "total_male", "total_female"),
             F.count(F.lit(1)).alias("row_count"))
    )
    return agg.withColumns({
        "male_ratio": safe_ratio(F.col("total_male"), F.col("total_migrants")),
        "female_ratio": safe_ratio(F.col("total_female"), F.col("total_migrants")),
    })


def education_features_all_origins(lines: DataFrame) -> DataFrame:
    """Education features for every origin code in one pass.

    The same sums, row counts and sex ratios as `education_features`, keyed by
    (origin, period, education group), where origin is coub stripped and
    upper-cased (NULL origins are dropped). One partially aggregated shuffle
    serves all origins, instead of one scan per origin.
    """
    agg = (
        lines.withColumn("origin", norm_code("coub"))
        .withColumn("education_group", education_group())
        .where(F.col("origin").isNotNull() & F.col("education_group").isNotNull())
        .groupBy("origin", "data_period", "education_group")
        .agg(*_sex_sums("total_migrants", "total_male", "total_female"),
             F.count(F.lit(1)).alias("row_count"))
    )
    return agg.withColumns({
        "male_ratio": safe_ratio(F.col("total_male"), F.col("total_migrants")),
        "female_ratio": safe_ratio(F.col("total_female"), F.col("total_migrants")),
    })


def profile_cube(lines: DataFrame) -> DataFrame:
    """Counts per period and origin for each way to keep or sum over education, sex and age group.

    In these three columns NULL means summed over and nothing else: a missing label reads 'unknown'.
    The lines are summed once by all columns, and the subtotals are built from those sums, so lines
    aren't multiplied by the eight grouping sets.
    """

    def label(name: str) -> Column:
        found = F.lower(strip_ws(name))
        return F.when(is_blank(name), F.lit("unknown")).otherwise(found)

    parts = ["education", "sex", "age_group"]
    sums = lines.groupBy(
        "data_period", norm_code("coub").alias("origin"), label("edu_lfs").alias("education"),
        F.coalesce(sex_of("sex"), label("sex")).alias("sex"), label("age_lfs").alias("age_group"),
    ).agg(F.sum(count_value()).alias("total"), F.count(F.lit(1)).alias("lines"))
    always = ["data_period", "origin"]
    kept = [[*always, *chosen] for n in range(len(parts) + 1) for chosen in combinations(parts, n)]
    sets = [[F.col(c) for c in columns] for columns in kept]
    return sums.groupingSets(sets, *always, *parts).agg(F.sum("total").alias("total"), F.sum("lines").alias("lines"))


def destination_coverage(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Origins, lines and lines with a valid count for every period of `files` and destination.

    A destination missing from a period has a row of zeros. Destinations and origins are compared
    regardless of case and outer spaces; lines without a destination are left out.
    """
    origin = norm_code("coub")
    by_origin = lines.where(~is_blank("country")).groupBy(
        "data_period", F.lower(strip_ws("country")).alias("destination"), F.when(origin != "", origin).alias("origin"),
    ).agg(F.count(F.lit(1)).alias("lines"), F.count_if(is_decimal("number")).alias("valid_lines"))
    found = by_origin.groupBy("data_period", "destination").agg(
        F.count("origin").alias("origins"), F.sum("lines").alias("lines"), F.sum("valid_lines").alias("valid_lines"))
    # One row for each destination holds all periods, of which there are few.
    periods = files.agg(F.collect_set("data_period").alias("periods"))
    grid = found.select("destination").distinct().join(F.broadcast(periods)).select(
        F.explode("periods").alias("data_period"), "destination")
    measures = [F.coalesce(c, F.lit(0)).alias(c) for c in ("origins", "lines", "valid_lines")]
    return grid.join(found, ["data_period", "destination"], "left").select(
        "data_period", "destination", *measures,
        F.try_divide("valid_lines", "lines").alias("valid_share"))


def revision_history(lines: DataFrame, files: DataFrame) -> DataFrame:
    """What each delivery did to the total of its period: the delivery it replaces, the change and the total since.

    Lines are summed by delivery first; windows hold the deliveries of one file or one period."""
    own = lines.groupBy("file_id").agg(F.sum(count_value()).alias("own"))
    totals = files.join(own, "file_id", "left").withColumn("own", F.coalesce("own", F.lit(0.0)))
    arrival = ["delivered_at", "file_id"]
    same_file = Window.partitionBy(*FILE_KEY).orderBy(*arrival)
    changes = totals.withColumns({
        "replaced_file_id": F.lag("file_id").over(same_file),
        "change": F.col("own") - F.coalesce(F.lag("own").over(same_file), F.lit(0.0))})
    so_far = Window.partitionBy("data_period").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("file_id", "data_period", "delivered_at", "replaced_file_id", "change",
                          F.sum("change").over(so_far).alias("period_total"))


# Years from one census to the next, and in an age group such as 25-29.
CENSUS_INTERVAL = 5


def cohort_change(lines: DataFrame) -> DataFrame:
    """Counts of each origin, destination and birth cohort, and their change since the census before.

    A cohort is named by the census year less the lower age of its group. Lines without a five-year
    age group, a year, an origin or a destination are left out."""
    start, age = F.substring("data_period", 1, 4), strip_ws("age_cen")
    lower, upper = [F.regexp_extract(age, "^([0-9]{1,3})-([0-9]{1,3})$", n).try_cast("int") for n in (1, 2)]
    year = F.when(start.rlike("^[0-9]{4}$"), start.try_cast("int"))
    known = lines.where(~is_blank("coub") & ~is_blank("country") & year.isNotNull() & (upper - lower == CENSUS_INTERVAL - 1))
    who = ["origin", "destination", "cohort"]
    totals = known.groupBy(
        norm_code("coub").alias("origin"), F.lower(strip_ws("country")).alias("destination"),
        (year - lower).alias("cohort"), year.alias("year")).agg(F.sum(count_value()).alias("total"))
    before = Window.partitionBy(*who).orderBy("year").rangeBetween(-CENSUS_INTERVAL, -CENSUS_INTERVAL)
    return totals.withColumn("previous_total", F.first("total").over(before)).withColumn(
        "change", F.col("total") - F.col("previous_total"))


def summable(number: Column | str = "number") -> Column:
    """Lines whose count is a number, NULL or blank (blank and NULL sum as NULL)."""
    return is_blank(number) | is_decimal(number)


def sum_by_all(df: DataFrame, measure: str = "number") -> DataFrame:
    """Sum the count over every distinct combination of all other columns.

    NULL equals NULL and '' differs from NULL in the keys. Lines whose count
    is neither a number nor blank are left out (set them aside first with
    `count_reason`). A table with no other column gives one grand total.
    Most combinations occur once, and their lines needn't meet any other. So only
    a hash of each line's keys is shuffled at first. Lines whose hash is unique
    are results as they are; the others are grouped by their keys, so two keys
    with one hash stay apart. If too many hashes repeat to be broadcast, all
    lines are grouped. `df` is read more than once and has to give the same rows.
    """
    if measure not in df.columns:
        raise ValueError(f"no column named {measure!r} among {df.columns}")
    keys = [c for c in df.columns if c != measure]
    rows = df.where(summable(measure))
    total = F.sum(count_value(measure)).alias("total")
    if not keys:
        return rows.agg(total)
    checkpoint_root(df.sparkSession)
    hashed = rows.select(F.xxhash64(*keys).alias("_repeated")).groupBy("_repeated").count()
    repeated = hashed.where("count > 1").select("_repeated").checkpoint()
    if not is_small(repeated):
        return rows.groupBy(*keys).agg(total)
    again = F.xxhash64(*keys) == F.col("_repeated")
    # Adding 0.0 makes a count of -0 what its sum is.
    single = rows.join(F.broadcast(repeated), again, "left_anti").select(*keys, (count_value(measure) + F.lit(0.0)).alias("total"))
    return single.unionAll(rows.join(F.broadcast(repeated), again, "left_semi").groupBy(*keys).agg(total))
