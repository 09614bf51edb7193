"""Joins against small per-file or per-delivery tables.

`broadcast_if_small` measures the actual byte size of the small side (one
aggregate over it) and adds a broadcast hint only when it fits under the
limit; otherwise the join is left to a shuffle join, where adaptive
execution splits skewed partitions (one file may hold a third of all rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

DEFAULT_LIMIT = 64 * 1024 * 1024


def _row_bytes(df: DataFrame) -> F.Column:
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)) + 8)
        elif isinstance(field.dataType, ArrayType):
            parts.append(F.coalesce(F.aggregate(
                c, F.lit(0).cast("long"),
                lambda acc, x: acc + F.coalesce(F.octet_length(x.cast("string")), F.lit(0)) + 8),
                F.lit(0)) + 16)
        else:
            parts.append(F.lit(16))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def measured_bytes(df: DataFrame) -> int:
    """Approximate in-memory size of `df` in bytes (data plus a small per-value overhead)."""
    value = df.agg(F.sum(_row_bytes(df)).alias("b")).first()["b"]
    return int(value or 0)


def is_small(df: DataFrame, limit: int | None = None) -> bool:
    """Whether the measured size of `df` is at most `limit` bytes, so that it can be broadcast."""
    if limit is None:
        conf = df.sparkSession.conf.get("spark.flowmart.broadcastLimit", None)
        limit = int(conf) if conf else DEFAULT_LIMIT
    return measured_bytes(df) <= limit


def broadcast_if_small(small: DataFrame, limit: int | None = None) -> DataFrame:
    """`small` with a broadcast hint when its measured size is at most `limit` bytes."""
    return F.broadcast(small) if is_small(small, limit) else small
