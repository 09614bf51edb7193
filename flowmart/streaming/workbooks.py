"""Streaming stock load: workbooks dropped into a folder are loaded as they arrive.

The binary file source lists new `.xlsx` files; each micro-batch parses its
workbooks on executors (see `flowmart.sources.workbooks`), reshapes them to
long stock rows and overwrites the partition of each workbook in the stock
table (dynamic partition overwrite on `workbook`). A workbook sent again
under the same name therefore replaces its earlier rows, and a batch replayed
after a restart rewrites the same partitions: nothing is added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmart.operators import layout
from flowmart.sources.workbooks import parse_workbook_files

STOCK_STREAM_COLUMNS = ["workbook", "destination", "destination_code", "origin", "origin_code",
                        "coverage", "data_type", "year", "total", "male", "female"]
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
STOCK_STREAM_SCHEMA = ("destination string, destination_code string, origin string, "
                       "origin_code string, coverage string, data_type string, year int, "
                       "total double, male double, female double, workbook string")


def merge_workbooks(batch: DataFrame, sink: str, cell_names: list[str]) -> None:
    """Replace the sink partition of every workbook in the batch with its stock rows.

    When the same workbook name arrives more than once in a batch, the most
    recently modified copy is loaded.
    """
    named = batch.withColumn("_name", F.element_at(F.split("path", "/"), -1))
    newest = Window.partitionBy("_name").orderBy(F.col("modificationTime").desc(),
                                                 F.col("path").desc())
    latest = named.withColumn("_r", F.row_number().over(newest)).where("_r = 1")
    cells = parse_workbook_files(latest, cell_names, required=False).drop("sheet_name")
    tidy = layout.tidy_stock(cells, cell_names, keys=["workbook"])
    (tidy.select(*STOCK_STREAM_COLUMNS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("workbook").parquet(sink))


def run_workbook_stream(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                        cell_names: list[str], files_per_trigger: int | None = None,
                        available_now: bool = True, await_end: bool = True):
    """Load workbooks arriving under `folder` (any depth) into the stock table at `sink`."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.xlsx")
              .option("recursiveFileLookup", "true").option("maxFileAge", "36500d"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    stream = reader.load(folder)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        merge_workbooks(batch, sink, cell_names)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if await_end:
        query.awaitTermination()
    return query


def read_stock_stream_table(spark: SparkSession, sink: str) -> DataFrame:
    """The stock table maintained by the workbook stream."""
    return spark.read.schema(STOCK_STREAM_SCHEMA).option("basePath", sink).parquet(sink) \
        .select(*STOCK_STREAM_COLUMNS)
