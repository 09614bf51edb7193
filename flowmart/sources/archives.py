"""CSV data inside ZIP archives, read as a Spark job.

Each archive is one row of the binary file source and is opened on an
executor; the first member whose name ends in `.csv` (any case), in archive
order, is parsed with the standard CSV reader and streamed out in batches. Its
header is the first record with enough non-blank cells, so title lines above it
are passed over.
An archive is one task (ZIP is not splittable), so parallelism comes from
the number of archives.
"""

from __future__ import annotations

import csv
import io
import posixpath
import sys
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

BATCH_ROWS = 10_000


class MissingCsvMember(ValueError):
    """An archive holds no member whose name ends in .csv."""


def first_csv_member(archive: zipfile.ZipFile) -> str:
    """Name of the first member ending in .csv (any case), in archive order."""
    for info in archive.infolist():
        if not info.is_dir() and info.filename.lower().endswith(".csv"):
            return info.filename
    raise MissingCsvMember(f"no .csv member among {archive.namelist()}")


def csv_rows(content: bytes | pa.Buffer, columns: list[str], min_cells: int = 1) -> Iterator[list[list[str | None]]]:
    """Batches of rows of the archive's first CSV member, cells placed by header name.

    Header names are matched stripped and regardless of case. Present cells
    are text ('' when empty); columns the header lacks are None. Raises
    `ValueError` if no record can be the header.
    """
    with zipfile.ZipFile(pa.BufferReader(content)) as archive:
        member = first_csv_member(archive)
        with archive.open(member) as raw:
            reader = csv.reader(io.TextIOWrapper(raw, encoding="utf-8-sig", newline=""), skipinitialspace=True)
            header = next((r for r in reader if sum(cell.strip() != "" for cell in r) >= min_cells), None)
            if header is None:
                raise ValueError(f"no header line in {member}")
            position = {}
            for i, name in enumerate(header):
                position.setdefault(name.strip().lower(), i)
            picks = [position.get(c) for c in columns]
            batch: list[list[str | None]] = []
            for row in reader:
                if not row:
                    continue
                batch.append([None if p is None else (row[p] if p < len(row) else "")
                              for p in picks])
                if len(batch) >= BATCH_ROWS:
                    yield batch
                    batch = []
            if batch:
                yield batch


def read_zipped_csvs(spark: SparkSession, paths: str | list[str], columns: list[str],
                     min_cells: int = 1) -> DataFrame:
    """Rows of the first CSV member of every archive, with the archive's file name.

    The header is the first record with at least `min_cells` non-blank cells.

    Raises (when the job runs) if an archive has no CSV member.
    """
    schema = ", ".join(["archive string"] + [f"`{c}` string" for c in columns])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                name = posixpath.basename(path.as_py())
                for rows in csv_rows(content.as_buffer(), columns, min_cells):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cells, pa.string()) for cells in ([name] * len(rows), *zip(*rows))], ["archive", *columns])

    reader = spark.read.format("binaryFile")
    if isinstance(paths, str):
        reader = reader.option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true")
    return reader.load(paths).select("path", "content").mapInArrow(parse, schema)


# Executors need not have this package installed: functions defined here
# travel with the tasks that call them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
