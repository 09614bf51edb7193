"""Hand-worked expectations on a seven-row stock table and other small inputs."""

from __future__ import annotations

import pytest

from flowmart.operators import census, marts, stock

SCHEMA = ("destination string, destination_code string, origin string, origin_code string, "
          "coverage string, data_type string, year int, total double, male double, "
          "female double, sheet_name string")
ROWS = [
    ("Portugal", "620", "Brazil", "76", None, "B", 2020, 100.0, 40.0, 60.0, "Table 1"),
    ("Portugal", "620", "Brazil", "76", None, "B", 2024, 200.0, 90.0, 110.0, "Table 1"),
    ("Japan", "392", "Brazil", "76", None, "C", 2020, 0.0, 0.0, 0.0, "Table 1"),
    ("Japan", "392", "Brazil", "76", None, "C", 2024, None, 5.0, 5.0, "Table 1"),
    ("Chile", "152", "Brasil", "BRA", None, None, 2024, 50.0, None, None, "Table 1"),
    ("Chile", "152", "Peru", "604", None, None, 2024, 300.0, 150.0, 150.0, "Table 1"),
    (None, None, "Brazil", "76", None, "B", 2024, 7.0, 3.0, 4.0, "Table 1"),
]


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_summary_drops_missing_total_only(golden):
    out = stock.canonical_summary(golden).collect()
    assert len(out) == 6 and all(r.total is not None for r in out)


def test_staging_drops_missing_destination_only(golden):
    assert stock.stage_stock(golden).count() == 6


def test_flow_features(golden):
    rows = marts.flow_features(stock.stage_stock(golden)).collect()
    got = {(r.destination, r.year): (r.male_ratio, r.female_ratio, r.sex_difference,
                                      r.sex_difference_ratio) for r in rows}
    assert got[("Portugal", 2020)] == (0.4, 0.6, -20.0, -0.2)
    assert got[("Portugal", 2024)] == (0.45, 0.55, -20.0, -0.1)
    assert got[("Japan", 2020)] == (None, None, None, None)
    assert got[("Japan", 2024)] == (None, None, None, None)


def test_outflow_by_destination_order(golden):
    out = [(r.destination, r.year, r.total_migrants)
           for r in marts.outflow_by_destination(stock.stage_stock(golden)).collect()]
    assert out == [("Portugal", 2020, 100.0), ("Japan", 2020, 0.0),
                   ("Portugal", 2024, 200.0), ("Japan", 2024, None)]


def test_outflow_by_year(golden):
    out = [tuple(r) for r in marts.outflow_by_year(stock.stage_stock(golden)).collect()]
    assert out == [(2020, 100.0, 40.0, 60.0, 0.4, 0.6),
                   (2024, 200.0, 95.0, 115.0, 0.475, 0.575)]


def test_sex_breakdown(golden):
    out = sorted((r.year, r.total_migrants, r.row_count)
                 for r in marts.sex_breakdown(stock.stage_stock(golden)).collect()
                 if r.total_migrants is not None)
    assert out == sorted([(2020, 100.0, 1), (2020, 0.0, 1), (2024, 350.0, 2), (2024, 200.0, 1)])
    assert marts.sex_breakdown(stock.stage_stock(golden)).count() == 5


def test_column_matching_never_gives_female_to_male(spark):
    df = spark.createDataFrame([("P", "B", "2020", "10", "6")],
                               "Destination string, Origin string, Period string, "
                               "Total_Migrants string, Female string")
    row = stock.canonical_summary(df).first()
    assert (row.destination_code, row.origin_code, row.male) == (None, None, None)
    assert (row.year, row.total, row.female) == (2020, 10.0, 6.0)
    with pytest.raises(ValueError):
        stock.canonical_summary(df.drop("Total_Migrants"))


def test_clean_keys(spark):
    df = spark.createDataFrame([(None, "x", 2020), ("   ", "y", 2020), ("  brazil\t", " z ", 2020)],
                               "destination string, origin string, year int")
    got = sorted(tuple(r) for r in stock.clean_keys(df).collect())
    assert got == [("", "y", 2020), ("brazil", "z", 2020)]


def test_sum_by_all_blank_is_null_and_bad_text_left_out(spark):
    df = spark.createDataFrame([("a", "5"), ("a", ""), ("a", "7"), ("b", "x"), ("c", None)],
                               "k string, number string")
    got = {r.k: r.total for r in census.sum_by_all(df).collect()}
    assert got == {"a": 12.0, "c": None}
    assert census.sum_by_all(df.select("number")).first().total == 12.0


def test_sum_by_all_shuffles_only_lines_that_repeat(spark):
    rows = [(f"k{i}", None if i % 2 else "x", str(i)) for i in range(50)] + [("k1", None, "4"), (None, "k1", "2")]
    df = spark.createDataFrame(rows, "k string, l string, number string")
    summed = census.sum_by_all(df)
    got = {(r.k, r.l): r.total for r in summed.collect()}
    assert got == {(k, l): float(n) for k, l, n in rows} | {("k1", None): 5.0}
    plan = summed._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and "LeftSemi" in plan
    spark.conf.set("spark.flowmart.broadcastLimit", "0")
    try:
        assert {(r.k, r.l): r.total for r in census.sum_by_all(df).collect()} == got
    finally:
        spark.conf.unset("spark.flowmart.broadcastLimit")


def test_census_features_loose_match(spark):
    cols = census.CENSUS_COLUMNS
    values = [("BRA",), ("Gibraltar",), ("PRT",), (None,), (" bra",)]
    df = spark.createDataFrame([tuple(v[0] if c == "coub" else ("1" if c == "number" else None)
                                      for c in cols) for v in values],
                               ", ".join(f"{c} string" for c in cols))
    kept = sorted(r.coub for r in census.census_features(df).collect())
    assert kept == [" bra", "BRA", "Gibraltar"]
