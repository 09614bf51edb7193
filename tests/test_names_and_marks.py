"""Values and names that are easily taken for others."""
from flowmart.operators.sketches import distinct_tuples_by_period
from flowmart.operators.stock import resolve_summary_columns
from flowmart.sources.clean_csv import infer_types


def test_male_never_takes_a_female_column():
    base = ["destination", "origin", "year", "total"]
    for pair in (["female_count", "male_count"], ["male_count", "female_count"]):
        found = resolve_summary_columns(base + pair)
        assert (found["male"], found["female"]) == ("male_count", "female_count")
    assert resolve_summary_columns([*base, "female_count"])["male"] is None


def test_numbers_with_a_type_letter_stay_text(spark):
    df = spark.createDataFrame([("12d", "1.5"), ("5f", "1e3")], "a string, b string")
    assert [t for _, t in infer_types(df).dtypes] == ["string", "double"]


def test_null_has_a_place_in_a_tuple(spark):
    df = spark.createDataFrame([("p", None, "x"), ("p", "x", None), ("p", "x", "x")],
                               "data_period string, a string, b string")
    assert distinct_tuples_by_period(df, ("a", "b")).first()["distinct_tuples"] == 3
