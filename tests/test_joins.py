"""The measured broadcast decision."""

from __future__ import annotations

from flowmart.operators.joins import broadcast_if_small, measured_bytes


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_is_broadcast_only_under_the_limit(spark):
    big = spark.range(100_000).withColumnRenamed("id", "k")
    small = spark.createDataFrame([(i, f"file-{i}") for i in range(50)], "k long, path string")
    size = measured_bytes(small)
    assert 50 * 16 < size < 50 * 64
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" in _plan(big.join(broadcast_if_small(small, size), "k"))
        assert "BroadcastHashJoin" not in _plan(big.join(broadcast_if_small(small, size - 1), "k"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
