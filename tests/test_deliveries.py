"""Delivery-log rules on hand-built deliveries."""

from __future__ import annotations

import datetime as dt

from flowmart.operators import census

SCHEMA = "file_id bigint, data_period string, source_file string, header string, delivered_at timestamp"


def _t(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


def _files(spark):
    return spark.createDataFrame([
        (1, "2000", "a.csv", "coub,number", _t(5)),
        (2, "2005 06", "a.csv", "coub, Sex ,number", _t(3)),   # later period, earlier arrival
        (3, "2000", "a.csv", "COUB,number", _t(9)),            # re-delivery of file 1
        (4, "2010 11", "b.csv", "coub", _t(5)),                # same time as file 1: not earlier
        (5, "2010 11", "b.csv", "coub,sex", _t(5)),            # tie with file 4: larger id wins
    ], SCHEMA)


def test_latest_delivery_ties_go_to_the_larger_id(spark):
    latest = {r.file_id for r in census.latest_deliveries(_files(spark)).collect()}
    assert latest == {2, 3, 5}
