"""Stock between countries, compared across releases, sources and directions.

Names are compared regardless of case and outer white space, so rows are first summed by those
names; joins and windows only see the sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowmart.functions.numbers import is_blank, parse_decimal, safe_ratio
from flowmart.functions.text import strip_ws
from flowmart.operators.census import count_value, education_group
from flowmart.operators.stock import filter_origin_or_code

FLOW = ["destination", "origin", "year"]
# Codes of regions, which overlap their countries, begin here.
FIRST_REGION_CODE = 900
# Part of the larger total by which two sums may differ and still count as equal.
TOLERANCE = 1e-9


def name(col: str) -> Column:
    """A country name as compared between sources."""
    return F.lower(strip_ws(col))


def flow_totals(stock: DataFrame) -> DataFrame:
    """Summed total of each (destination, origin, year); rows that lack one of these are left out."""
    keyed = stock.where(F.col("destination").isNotNull() & F.col("origin").isNotNull() & F.col("year").isNotNull())
    return keyed.groupBy(name("destination").alias("destination"), name("origin").alias("origin"),
                         F.col("year").cast("int").alias("year")).agg(F.sum(F.col("total").cast("double")).alias("total"))


def release_changes(stored: DataFrame, release: DataFrame) -> DataFrame:
    """Every flow that `release` would add to the `stored` stock, remove from it or change.

    A flow without a known total differs from one with any number, and equals another without."""
    old = flow_totals(stored).withColumnRenamed("total", "old_total").withColumn("_old", F.lit(True))
    new = flow_totals(release).withColumnRenamed("total", "new_total").withColumn("_new", F.lit(True))
    a, b = F.col("old_total"), F.col("new_total")
    equal = F.coalesce(F.abs(b - a) <= TOLERANCE * F.greatest(F.abs(a), F.abs(b)), a.isNull() & b.isNull())
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").when(~equal, "changed")
    return old.join(new, FLOW, "full").withColumn("change", change).where(F.col("change").isNotNull()).select(
        *FLOW, "change", "old_total", "new_total", (b - a).alias("difference"))


def _between_countries(stock: DataFrame) -> DataFrame:
    """Rows with a total, a year and two names, without those of regions."""
    region = F.coalesce(parse_decimal(F.col("destination_code").cast("string")) >= FIRST_REGION_CODE, F.lit(False))
    return stock.where(~is_blank("destination") & ~is_blank("origin") & F.col("year").isNotNull()
                       & F.col("total").isNotNull() & ~region)


def migration_balance(stock: DataFrame) -> DataFrame:
    """Per country and year the migrants living there, its own people living abroad, and the balance.

    Each row counts for both of its countries in one aggregation. Regions are left out."""
    # Sums by flow first, so that only they are counted twice.
    roles = flow_totals(_between_countries(stock)).select("year", F.inline(F.array(
        F.struct(F.col("destination").alias("country"), F.col("total").alias("came"), F.lit(None).cast("double").alias("left")),
        F.struct(F.col("origin").alias("country"), F.lit(None).cast("double").alias("came"), F.col("total").alias("left")))))
    return roles.groupBy("country", "year").agg(
        F.sum("came").alias("immigrants"), F.sum("left").alias("emigrants")).withColumn(
        "balance", F.col("immigrants") - F.col("emigrants"))


def _origin_census(lines: DataFrame, code: str) -> DataFrame:
    """Census lines of one origin by destination and year, the year its period begins in."""
    start = F.substring("data_period", 1, 4)
    return lines.where((name("coub") == code.lower()) & ~is_blank("country") & start.rlike("^[0-9]{4}$")).select(
        name("country").alias("destination"), start.cast("int").alias("year"), count_value().alias("count"), "edu_lfs")


def _origin_stock(stock: DataFrame, files: DataFrame, origin: str, code: str) -> DataFrame:
    """Stock of one origin by destination, for the years in which a census period begins."""
    years = files.select(F.substring("data_period", 1, 4).try_cast("int").alias("year")).distinct()
    rows = filter_origin_or_code(stock, origin, code).where(~is_blank("destination"))
    sums = rows.groupBy(name("destination").alias("destination"), F.col("year").cast("int").alias("year")).agg(
        F.sum("total").alias("stock_total"))
    return sums.join(years, "year", "left_semi")


def census_against_stock(lines: DataFrame, files: DataFrame, stock: DataFrame, origin: str = "brazil",
                         code: str = "bra") -> DataFrame:
    """One origin's census counts beside its stock for each destination and year that either has."""
    counts = _origin_census(lines, code).groupBy("destination", "year").agg(F.sum("count").alias("census_total"))
    both = counts.join(_origin_stock(stock, files, origin, code), ["destination", "year"], "full")
    census, total = F.col("census_total"), F.col("stock_total")
    return both.select("destination", "year", "census_total", "stock_total", (census - total).alias("difference"),
                       safe_ratio(census, total).alias("ratio"))


def stock_by_education(lines: DataFrame, files: DataFrame, stock: DataFrame, origin: str = "brazil",
                       code: str = "bra") -> DataFrame:
    """One origin's stock by education group, its totals split by the groups' shares of census counts."""
    group = education_group("edu_lfs")
    counts = _origin_census(lines, code).where(group.isNotNull()).groupBy(
        "destination", "year", group.alias("education_group")).agg(F.sum("count").alias("count"))
    whole = counts.groupBy("destination", "year").agg(F.sum("count").alias("whole"))
    shares = counts.join(whole, ["destination", "year"]).withColumn("share", safe_ratio(F.col("count"), F.col("whole")))
    known = shares.join(_origin_stock(stock, files, origin, code), ["destination", "year"]).where(
        F.col("share").isNotNull() & F.col("stock_total").isNotNull())
    return known.select("destination", "year", "education_group", "share", "stock_total",
                        (F.col("share") * F.col("stock_total")).alias("estimate"))


def estimated_flows(stock: DataFrame) -> DataFrame:
    """How many people of each origin moved from one country to another between successive years.

    A smaller stock is a loss and a larger one a gain. The origin country itself balances the
    changes abroad: who is new there left it. Each loss is dealt to the gaining countries in
    proportion to their gains. Countries without a stock in both years are left out.
    """
    totals = flow_totals(_between_countries(stock)).where("destination <> origin")
    later = F.lead("year").over(Window.orderBy("year"))
    # One row for each year that is reported.
    years = totals.select("year").distinct().withColumn("to_year", later).where("to_year is not null")
    after = totals.select("origin", "destination", F.col("year").alias("to_year"), F.col("total").alias("after"))
    abroad = totals.join(F.broadcast(years), "year").join(after, ["origin", "destination", "to_year"]).select(
        "origin", F.col("year").alias("from_year"), "to_year", F.col("destination").alias("country"),
        (F.col("after") - F.col("total")).alias("change"))
    between = ["origin", "from_year", "to_year"]
    home = abroad.groupBy(*between).agg((-F.sum("change")).alias("change")).select(
        *between, F.col("origin").alias("country"), "change")
    changes = abroad.unionAll(home)
    gains = changes.where("change > 0").select(*between, F.col("country").alias("to_country"), F.col("change").alias("gain"))
    gained = gains.groupBy(*between).agg(F.sum("gain").alias("gained"))
    losses = changes.where("change < 0").join(gained, between)
    return losses.join(gains, between).select(
        *between, F.col("country").alias("from_country"), "to_country",
        (-F.col("change") * F.col("gain") / F.col("gained")).alias("migrants"))
