"""Census loads from streams of deliveries.

* `census_incremental_ingest`: load the deliveries that have arrived, then stop; the next run resumes
  from the checkpoint. The table holds every line of the latest delivery of each file.
* `census_stream_ingest`: the same, keeping the columns the downstream reports read.
* `census_stream_origin_totals`: running totals per period and origin that retract a replaced delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowmart.operators.census import CENSUS_COLUMNS
from flowmart.streaming import deliveries as d

LINE_SCHEMA = ", ".join(["file_id bigint", *[f"{c} string" for c in CENSUS_COLUMNS]])
STREAM_COLUMNS = ["coub", "number", "country", "sex", "edu_lfs"]


def census_incremental_ingest(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                              files_per_trigger: int | None = None) -> DataFrame:
    """Run the incremental load once and return the census table it maintains."""
    d.load_deliveries(spark, landing, LINE_SCHEMA, sink, checkpoint, files_per_trigger=files_per_trigger)
    return read_census_table(spark, sink)


def read_census_table(spark: SparkSession, sink: str) -> DataFrame:
    """The census table maintained by the incremental load, in published column order."""
    return d.read_current(spark, sink, LINE_SCHEMA).select(
        "file_id", "delivered_at", *d.FILE_KEY, *CENSUS_COLUMNS)


def census_stream_ingest(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                         files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Stream deliveries into a sink holding the latest delivery of each file."""
    d.load_deliveries(spark, landing, LINE_SCHEMA, sink, checkpoint,
                      prepare=lambda lines: lines.select("file_id", *STREAM_COLUMNS),
                      files_per_trigger=files_per_trigger, available_now=available_now)
    schema = ", ".join(["file_id bigint", *[f"{c} string" for c in STREAM_COLUMNS]])
    return d.read_current(spark, sink, schema).select("file_id", *d.FILE_KEY, *STREAM_COLUMNS)


def census_stream_origin_totals(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                                files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Stream deliveries into per-delivery partial sums; return the current totals."""
    d.load_deliveries(spark, landing, LINE_SCHEMA, sink, checkpoint, prepare=d.per_delivery_origin_partials,
                      files_per_trigger=files_per_trigger, available_now=available_now)
    return d.origin_totals(spark, sink)
