"""Ingest jobs: delivered files in, stored tables out.

* `census_ingest` loads a folder tree of census CSVs (headers differ between
  files and periods) into the census table, with provenance.
* `stock_workbook_load` loads stock workbooks (sheet 'Table 1', wide year
  columns) into the long stock table.
* `stock_csv_load` loads a long stock CSV export with junk lines before the
  header, typed by inference, without unpivoting.
* `stock_archive_load` loads such exports from ZIP archives, with one type per
  column for all of them.
* `load_stock` picks the stock reader by file suffix, `load_stock_files` loads
  files of all kinds into one table.
* `ingest` checks all inputs, clears the store, then loads the census and the stock.
* `all_mode` ingests, builds the canonical summary and reports the largest flows.

Every table is replaced as a whole (see `flowmart.sources.tables`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmart.functions.numbers import parse_decimal
from flowmart.operators import layout, ranking
from flowmart.operators.census import CENSUS_COLUMNS
from flowmart.operators.stock import STOCK_COLUMNS, canonical_summary
from flowmart.plans import preflight
from flowmart.session import store_path
from flowmart.sources import archives, clean_csv, csv_tree, workbooks
from flowmart.sources.tables import drop_table, replaced_table

CENSUS_TABLE = "census"
STOCK_TABLE = "stock"
SUMMARY_TABLE = "summary"

# Files that an earlier cleaning step leaves beside the census data.
SCRATCH_FILES = ("migration_source.csv", "migration_cleaned.csv")
# A title above the header of an export fills one cell, a header more.
HEADER_CELLS = 2

# Cell names of a stock sheet by position: the 31 layout columns, then notes.
SHEET_CELLS = [*layout.stock_layout(), "notes"]


def census_from_tree(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """Census lines from a file tree, scratch files left out: 35 census columns, then data_period
    and source_file."""
    raw = csv_tree.read_period_csvs(spark, root, glob, exclude=SCRATCH_FILES)
    cols = [F.col(c) if c in raw.columns else F.lit(None).cast("string").alias(c)
            for c in CENSUS_COLUMNS]
    return raw.select(*cols, "data_period", "source_file")


def census_ingest(spark: SparkSession, root: str, name: str = CENSUS_TABLE) -> DataFrame:
    """Load the census file tree into the census table, replacing it; fails if no file."""
    return replaced_table(census_from_tree(spark, root), name)


def stock_from_workbooks(spark: SparkSession, paths: str | list[str],
                         sheet: str = "Table 1", header_row: int = 10) -> DataFrame:
    """Long stock rows from the stock sheet of every workbook, plus `workbook`."""
    cells = workbooks.read_workbooks(spark, paths, SHEET_CELLS, sheet, header_row)
    tidy = layout.tidy_stock(cells, SHEET_CELLS, keys=["workbook"])
    return tidy.withColumn("sheet_name", F.lit(sheet))


def stock_workbook_load(spark: SparkSession, paths: str | list[str],
                        name: str = STOCK_TABLE) -> DataFrame:
    """Load stock workbooks into the stock table, replacing it."""
    return replaced_table(stock_from_workbooks(spark, paths).select(*STOCK_COLUMNS), name)


def stock_csv_load(spark: SparkSession, path: str, name: str = STOCK_TABLE) -> DataFrame:
    """Load a long stock CSV (junk before the header) with inferred types; no unpivot."""
    text = clean_csv.read_clean_csv(spark, path, empty_as=None, min_cells=HEADER_CELLS)
    return replaced_table(clean_csv.infer_types(text), name)


def stock_archive_load(spark: SparkSession, paths: str | list[str], name: str = STOCK_TABLE) -> DataFrame:
    """Load long stock exports from ZIP archives into the stock table, replacing it.

    Types are inferred over all archives, so an archive whose codes are all
    numbers gets the same type as the others. The table is replaced only once
    every archive was read; one without a CSV member fails the load.
    """
    text = archives.read_zipped_csvs(spark, paths, STOCK_COLUMNS, HEADER_CELLS)
    filled = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in STOCK_COLUMNS]
    return replaced_table(clean_csv.infer_types(text.select(*filled)), name)


def _suffix(path: str) -> str:
    return path.rsplit(".", 1)[-1].lower() if "." in path else ""


def load_stock(spark: SparkSession, path: str, name: str = STOCK_TABLE) -> DataFrame:
    """Load one stock file, choosing the reader by suffix: .xlsx, .csv or .zip."""
    suffix = _suffix(path)
    if suffix == "xlsx":
        return stock_workbook_load(spark, [path], name)
    if suffix == "csv":
        return stock_csv_load(spark, path, name)
    if suffix == "zip":
        return stock_archive_load(spark, [path], name)
    if suffix == "xls":
        raise ValueError(f"legacy .xls workbooks are not supported, save {path} as .xlsx")
    raise ValueError(f"no stock reader for {path}")


def load_stock_files(spark: SparkSession, paths: list[str], name: str = STOCK_TABLE) -> DataFrame:
    """Load stock files of any kind into one table, each by the reader for its suffix.

    All get the types of the stock table: codes are text as written, years whole numbers and measures
    numbers, or NULL where a cell is none."""
    other = [path for path in paths if _suffix(path) not in ("xlsx", "csv", "zip")]
    if other or not paths:
        raise ValueError(f"no stock reader for {other or 'no file'}")
    books, exports, zipped = ([p for p in paths if _suffix(p) == suffix] for suffix in ("xlsx", "csv", "zip"))
    frames = [stock_from_workbooks(spark, books)] if books else []
    texts = [clean_csv.read_clean_csv(spark, path, None, HEADER_CELLS) for path in exports]
    if zipped:
        texts.append(archives.read_zipped_csvs(spark, zipped, STOCK_COLUMNS, HEADER_CELLS))
    kinds = {"year": "int"} | dict.fromkeys(layout.MEASURES, "double")
    for text in texts:
        cells = {c: F.nullif(F.col(c), F.lit("")) if c in text.columns else F.lit(None).cast("string") for c in STOCK_COLUMNS}
        frames.append(text.select(*[
            (parse_decimal(cell).cast(kinds[c]) if c in kinds else cell).alias(c) for c, cell in cells.items()]))
    return replaced_table(csv_tree.union_by_name([frame.select(*STOCK_COLUMNS) for frame in frames]), name)


def _ingested(spark: SparkSession, census_root: str,
              stock_paths: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """Check the inputs, drop the previous tables, load census, then stock; both as this run wrote them."""
    preflight.require_loadable(preflight.inspect_inputs(spark, census_root, stock_paths, SCRATCH_FILES))
    for table in (CENSUS_TABLE, STOCK_TABLE, SUMMARY_TABLE):
        drop_table(spark, store_path(spark, table))
    return census_ingest(spark, census_root), stock_workbook_load(spark, stock_paths)


def ingest(spark: SparkSession, census_root: str, stock_paths: str | list[str]) -> DataFrame:
    """The ingest run: check all inputs, drop the previous tables, load census, then stock.

    Inputs that can't be loaded stop the run before anything changes. The old tables are gone before loading starts, even if loading then
    fails; a failed load leaves nothing under the final table name. Returns
    one row per table written with its row count.
    """
    census, stock = _ingested(spark, census_root, stock_paths)
    counts = [(CENSUS_TABLE, census.count()), (STOCK_TABLE, stock.count())]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def all_mode(spark: SparkSession, census_root: str, stock_paths: str | list[str],
             limit: int = 20) -> DataFrame:
    """The default run: ingest, store the canonical summary, report the largest flows."""
    _, stock = _ingested(spark, census_root, stock_paths)
    return ranking.top_flows(replaced_table(canonical_summary(stock), SUMMARY_TABLE), limit)
