"""Delivery streams on small hand-built deliveries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from flowmart.streaming import deliveries as d

T0, T1, T2 = (dt.datetime(year, 1, 1) for year in (2021, 2022, 2023))
LINES = "file_id bigint, coub string, number string"


class Landing:
    """A landing folder and one load into a sink."""

    def __init__(self, spark, prepare=None):
        self.spark, self.prepare, self.work = spark, prepare, tempfile.mkdtemp(prefix="flowmart-deliveries-")
        self.landing, self.sink = os.path.join(self.work, "landing"), os.path.join(self.work, "sink")

    def lines(self, *rows):
        self.spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(f"{self.landing}/lines")

    def delivery(self, *rows):
        self.spark.createDataFrame(rows, d.DELIVERY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.landing}/deliveries")

    def load(self, files_per_trigger=None, sink=None):
        sink = sink or self.sink
        d.load_deliveries(self.spark, self.landing, LINES, sink, sink + "-checkpoint", self.prepare, files_per_trigger)
        return self.rows(sink)

    def rows(self, sink=None):
        found = d.read_current(self.spark, sink or self.sink, LINES)
        return sorted((r.file_id, r.data_period, r.source_file, r.coub) for r in found.collect())


def test_the_latest_delivery_of_each_file_counts(spark):
    given = Landing(spark)
    given.lines((5, "BRA", "1"), (5, "PRT", "1"), (7, "JPN", "1"), (8, "BRA", "1"))
    # Of two at the same time the larger id counts. Another period has its own file.
    given.delivery((5, T1, "2000", "a.csv"), (7, T1, "2000", "a.csv"), (8, T1, "2005 06", "a.csv"))
    first = [(7, "2000", "a.csv", "JPN"), (8, "2005 06", "a.csv", "BRA")]
    assert given.load() == first and given.load() == first
    # One that arrives late is older than what is there.
    given.lines((3, "X", "1"))
    given.delivery((3, T0, "2000", "a.csv"))
    assert given.load() == first
    given.lines((9, "GIB", "1"), (9, "GIB", "1"))
    given.delivery((9, T2, "2000", "a.csv"))
    assert given.load() == [(8, "2005 06", "a.csv", "BRA"), *[(9, "2000", "a.csv", "GIB")] * 2]


def test_a_delivery_counts_as_a_whole_and_without_lines_too(spark):
    given = Landing(spark)
    given.lines((1, "OLD", "1"), (2, "KEPT", "1"))
    given.delivery((1, T1, "2000", "a.csv"), (2, T1, "2000", "b.csv"))
    before = given.load()
    # Lines that land ahead of their delivery's row, in several files, don't show yet.
    given.lines((3, "BRA", "1"))
    assert given.load() == before
    given.lines((3, "PRT", "1"))
    given.delivery((3, T2, "2000", "a.csv"))
    assert given.load(1) == [(2, "2000", "b.csv", "KEPT"), (3, "2000", "a.csv", "BRA"), (3, "2000", "a.csv", "PRT")]
    given.delivery((4, T2, "2000", "b.csv"), (5, T2, None, None))
    expected = [(3, "2000", "a.csv", "BRA"), (3, "2000", "a.csv", "PRT")]
    assert given.load() == expected
    # Other batches, all in one run, give the same.
    for name, files in (("all", None), ("one", 1)):
        assert given.load(files, os.path.join(given.work, name)) == expected
    with pytest.raises(ValueError, match="another checkpoint"):
        d.load_deliveries(spark, given.landing, LINES, given.sink, os.path.join(given.work, "lost"))


def test_no_lines_at_all(spark):
    given = Landing(spark)
    given.delivery((1, T1, "2000", "a.csv"))
    assert given.load() == []


def test_origin_totals_retract_and_keep_null_origin(spark):
    given = Landing(spark, d.per_delivery_origin_partials)
    given.rows = lambda sink: {(r.data_period, r.origin): (r.total, r.lines, r.valid_lines)
                               for r in d.origin_totals(spark, sink).collect()}
    given.lines((1, " bra", "5"), (1, "BRA", "x"), (1, None, "2"), (2, "BRA", "1e3"), (2, None, "NA"))
    given.delivery((1, T1, "2000", "a.csv"), (2, T1, "2000", "b.csv"))
    assert given.load() == {("2000", "BRA"): (1005.0, 3, 2), ("2000", None): (2.0, 2, 1)}
    given.lines((3, "BRA", "7"))
    given.delivery((3, T2, "2000", "a.csv"))
    assert given.load() == {("2000", "BRA"): (1007.0, 2, 2), ("2000", None): (None, 1, 0)}
