"""Stock runs against reference SQL over the same tables."""

from __future__ import annotations

import pytest

from flowmart.plans import stock_runs as r
from tests.conftest import assert_same_rows

CASES = [
    (r.scan_stock, r.SCAN_STOCK_SQL, False),
    (r.store_and_replace, r.STOCK_OF_YEAR_SQL, False),
    (r.publish_year_view, r.STOCK_OF_YEAR_SQL, False),
    (r.stock_by_year, r.STOCK_OF_YEAR_SQL, False),
    (r.origin_rows, r.ORIGIN_ROWS_SQL, False),
    (r.origin_or_code_rows, r.ORIGIN_OR_CODE_ROWS_SQL, False),
    (r.staged_stock_view, r.STAGED_STOCK_SQL, False),
    (r.stock_with_clean_keys, r.CLEAN_KEYS_SQL, False),
    (r.build_summary, r.SUMMARY_SQL, False),
    (r.flow_features_table, r.FLOW_FEATURES_SQL, False),
    (r.outflow_by_destination_view, r.OUTFLOW_BY_DESTINATION_SQL, False),
    (r.outflow_by_year_view, r.OUTFLOW_BY_YEAR_SQL, True),
    (r.sex_breakdown_view, r.SEX_BREAKDOWN_SQL, False),
    (r.outflow_all_origins, r.OUTFLOW_ALL_ORIGINS_SQL, False),
    (r.largest_flows, r.TOP_FLOWS_SQL, True),
    (r.origin_top_destinations, r.TOP_DESTINATIONS_SQL, True),
    (r.origin_top_destinations_in_year, r.TOP_DESTINATIONS_IN_YEAR_SQL, True),
    (r.top_destinations_every_origin, r.TOP_DESTINATIONS_PER_ORIGIN_SQL, False),
    (r.stock_quality, r.STOCK_QUALITY_SQL, False),
    (r.destination_growth, r.DESTINATION_GROWTH_SQL, False),
    (r.outflow_report, r.OUTFLOW_REPORT_SQL, True),
]


@pytest.mark.parametrize("run,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf, run, sql, ordered):
    assert_same_rows(run(spark, sf), sql, sf, ordered=ordered)


@pytest.mark.parametrize("run,sql,ordered", CASES[:12], ids=[c[0].__name__ for c in CASES[:12]])
def test_odd_rows(spark, run, sql, ordered):
    from tests.conftest import data_root
    import os
    odd = os.path.join(data_root(), "odd")
    assert_same_rows(run(spark, odd), sql, odd, ordered=ordered)


def test_origin_shares(spark, sf):
    assert_same_rows(r.origin_shares(spark, sf), r.ORIGIN_SHARES_SQL, sf)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_growth_all_origins(spark, scale):
    from tests.conftest import data_root
    import os
    folder = os.path.join(data_root(), scale)
    assert_same_rows(r.growth_all_origins(spark, folder), r.GROWTH_ALL_ORIGINS_SQL, folder)
