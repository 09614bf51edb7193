"""Streams of census deliveries that keep only the latest delivery of each file.

Two kinds of Parquet files land in one folder: the lines of a delivery under `lines`, in any number of
files, and then, under `deliveries`, one row that says which file was delivered and when. Both are read
as checkpointed streams. Each batch of deliveries is handled in three steps:

1. its rows are logged;
2. all lines that have landed are loaded. Those of the logged deliveries are among them, as a
   delivery's row lands last;
3. the latest delivery of each logged file becomes current, as a new version of a small table.

Readers take the lines of current deliveries. So a delivery replaces the earlier one of its file at one
moment and as a whole, also if it has no lines. Every batch goes into a folder of its own, and one that
is repeated after a failure finds its folder complete or writes it again: stopping and restarting, or
other batches, give the same table.

Running totals work alike: lines are summed per delivery and origin in each batch, and the totals are
sums over the current deliveries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowmart.functions.numbers import is_decimal, parse_decimal
from flowmart.functions.text import norm_code
from flowmart.operators.joins import broadcast_if_small
from flowmart.sources.tables import path_exists, read_table_at, write_table_at

FILE_KEY = ["data_period", "source_file"]
DELIVERY_SCHEMA = "file_id bigint, delivered_at timestamp, data_period string, source_file string"


def current_deliveries(log: DataFrame) -> DataFrame:
    """The latest delivery of each file among the logged ones."""
    rank = Window.partitionBy(*FILE_KEY).orderBy(F.col("delivered_at").desc(), F.col("file_id").desc())
    return log.select("file_id", "delivered_at", *FILE_KEY).withColumn("_r", F.row_number().over(rank)).where(
        "_r = 1").drop("_r")


def add_batch(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch into its own folder; one that is complete already stays as it is."""
    own = f"{folder}/batch={batch_id}"
    if not path_exists(batch.sparkSession, f"{own}/_SUCCESS"):
        batch.write.mode("overwrite").parquet(own)


def _batches(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """All rows of the batches in `folder`, none if there is no batch yet."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).drop("batch")


def publish(spark: SparkSession, sink: str) -> None:
    """Make the latest logged delivery of each file current."""
    log = _batches(spark, f"{sink}/deliveries", DELIVERY_SCHEMA)
    write_table_at(current_deliveries(log), f"{sink}/current")


def _stream(spark: SparkSession, folder: str, schema: StructType | str, checkpoint: str,
            each_batch: Callable[[DataFrame, int], None], files_per_trigger: int | None, available_now: bool):
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d").option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    writer = reader.parquet(folder).writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def load_deliveries(spark: SparkSession, landing: str, line_schema: StructType | str, sink: str, checkpoint: str,
                    prepare: Callable[[DataFrame], DataFrame] | None = None, files_per_trigger: int | None = None,
                    available_now: bool = True, await_end: bool = True):
    """Load the deliveries that land in `landing` into `sink`.

    `prepare` may reshape each batch of lines, such as sum it; its result must keep `file_id`. With
    `available_now` the run takes what has landed and ends; the next one goes on from the checkpoint.
    Else it waits for more. A sink belongs to one checkpoint: without it everything would be read
    again, so a sink whose checkpoint is missing is refused.
    """
    sink, landing = sink.rstrip("/"), landing.rstrip("/")
    if path_exists(spark, sink) and not path_exists(spark, checkpoint):
        raise ValueError(f"{sink} was filled from another checkpoint than {checkpoint}; load into a new sink")

    def each_lines(batch: DataFrame, batch_id: int) -> None:
        add_batch(prepare(batch) if prepare else batch, f"{sink}/lines", batch_id)

    def each_deliveries(batch: DataFrame, batch_id: int) -> None:
        add_batch(batch, f"{sink}/deliveries", batch_id)
        if path_exists(spark, f"{landing}/lines"):
            _stream(spark, f"{landing}/lines", line_schema, f"{checkpoint}/lines", each_lines, files_per_trigger,
                    available_now=True).awaitTermination()
        publish(spark, sink)

    query = _stream(spark, f"{landing}/deliveries", DELIVERY_SCHEMA, f"{checkpoint}/deliveries", each_deliveries,
                    files_per_trigger, available_now)
    if await_end:
        query.awaitTermination()
    return query


def read_current(spark: SparkSession, sink: str, schema: StructType | str) -> DataFrame:
    """The loaded rows of current deliveries, with the delivery's time, period and file name."""
    sink = sink.rstrip("/")
    if not path_exists(spark, f"{sink}/current"):
        current = spark.createDataFrame([], DELIVERY_SCHEMA)
    else:
        current = read_table_at(spark, f"{sink}/current")
    return _batches(spark, f"{sink}/lines", schema).join(broadcast_if_small(current), "file_id")


def per_delivery_origin_partials(batch: DataFrame) -> DataFrame:
    """Per delivery and origin: summed valid counts, lines and lines with a valid count."""
    return (
        batch.groupBy("file_id", norm_code("coub").alias("origin"))
        .agg(F.sum(parse_decimal("number")).alias("total"),
             F.count(F.lit(1)).alias("lines"),
             F.count(F.when(is_decimal("number"), 1)).alias("valid_lines"))
    )


PARTIALS_SCHEMA = "file_id bigint, origin string, total double, lines bigint, valid_lines bigint"


def origin_totals(spark: SparkSession, sink: str) -> DataFrame:
    """Current totals per (period, origin) from the per-delivery partials."""
    return read_current(spark, sink, PARTIALS_SCHEMA).groupBy("data_period", "origin").agg(
        F.sum("total").alias("total"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("valid_lines").cast("long").alias("valid_lines"))
