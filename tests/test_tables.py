"""Stored tables: full replacement, refusal to touch foreign folders, pruning."""

from __future__ import annotations

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest

from flowmart.plans import stock_runs
from flowmart.sources import tables


def test_write_replaces_never_appends(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="flowmart-tbl-"), "t")
    tables.write_table_at(spark.range(10), path)
    tables.write_table_at(spark.range(3), path)
    assert sorted(r.id for r in tables.read_table_at(spark, path).collect()) == [0, 1, 2]
    assert len(tables.superseded_versions(spark, path)) == 1


def test_readers_outlive_a_replacement(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="flowmart-tbl-"), "t")
    tables.write_table_at(spark.range(10), path)
    before = tables.read_table_at(spark, path)
    tables.write_table_at(spark.range(3), path)
    assert before.count() == 10
    tables.drop_table(spark, path)
    assert before.count() == 10
    with pytest.raises(FileNotFoundError):
        tables.read_table_at(spark, path)


def test_writers_at_the_same_time_leave_one_whole_table(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="flowmart-tbl-"), "t")
    with ThreadPoolExecutor(4) as pool:
        written = list(pool.map(lambda n: tables.write_table_at(spark.range(n), path), [10, 20, 30, 40]))
    assert [spark.read.parquet(w).count() for w in written] == [10, 20, 30, 40]
    assert tables.read_table_at(spark, path).count() in (10, 20, 30, 40)


def test_failed_write_keeps_the_old_rows(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="flowmart-tbl-"), "t")
    tables.write_table_at(spark.range(3), path)
    with pytest.raises(Exception, match="no rows today"):
        tables.write_table_at(spark.range(3).selectExpr("raise_error('no rows today') AS id"), path)
    assert tables.read_table_at(spark, path).count() == 3


def test_foreign_folder_is_left_alone(spark):
    root = tempfile.mkdtemp(prefix="flowmart-tbl-")
    foreign = os.path.join(root, "user_data")
    os.makedirs(foreign)
    # made up for the test: a folder the library did not write
    with open(os.path.join(foreign, "keep.txt"), "w") as fh:
        fh.write("precious\n")
    with pytest.raises(tables.NotAFlowmartTable):
        tables.write_table_at(spark.range(1), foreign)
    with pytest.raises(tables.NotAFlowmartTable):
        tables.drop_table(spark, foreign)
    assert os.path.exists(os.path.join(foreign, "keep.txt"))
    assert not [n for n in os.listdir(root) if "staging" in n]


def test_year_filter_reads_one_partition(spark, sf):
    df = stock_runs.stock_by_year(spark, sf)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    years = {r.year for r in df.select("year").distinct().collect()}
    assert years <= {2024}
    whole = tables.read_table(spark, "stock_by_year")
    assert whole.count() == spark.read.parquet(f"{sf}/stock_long.parquet").count()


def test_published_view_is_lazy_and_replaced(spark, sf):
    df = stock_runs.publish_year_view(spark, sf)
    assert {r.year for r in df.select("year").distinct().collect()} == {2024}
    plan = spark.table("stock_of_year")._jdf.queryExecution().analyzed().toString()
    assert "stock_long.parquet" in plan or "Relation" in plan
