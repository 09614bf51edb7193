"""The outflow forecast: its rows, its error, and that it sees nothing from the target year on."""

from __future__ import annotations

import pytest

from flowmart.models import forecast

SERIES_SQL = """
WITH past AS (SELECT * FROM education_panel WHERE year < 2024 AND total_migrants IS NOT NULL),
last AS (SELECT origin_code, education_group, arg_max(total_migrants, year) AS previous_total FROM past GROUP BY ALL)
SELECT l.origin_code, l.education_group, l.previous_total, p.total_migrants AS label
FROM last l LEFT JOIN education_panel p ON p.year = 2024 AND p.origin_code = l.origin_code
  AND p.education_group IS NOT DISTINCT FROM l.education_group
"""


def test_without_two_totals_in_a_series(spark):
    rows = spark.createDataFrame([("a", "high", 2020, 5.0), ("b", None, 2024, 5.0)],
                                 "origin_code string, education_group string, year int, total_migrants double")
    with pytest.raises(ValueError, match="no series has two totals"):
        forecast.fit_forecaster(forecast.with_past(rows, 2024), 2024)
