"""Loading one stock file, the reader chosen by suffix."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

import pytest

from flowmart.plans import ingest_jobs
from tests.test_sources import _workbook

CSV = ("Stock export\n\n,,\n"
       "destination,destination_code,origin,origin_code,coverage,data_type,year,total,male,female,sheet_name\n"
       '"Chile","152","Peru","604",,"B",2020,300.0,150.0,150.0,"Table 1"\n'
       '"Japan","392.0","Brazil","76",,,2024,,5.0,5.0,"Table 1"\n')


def _folder() -> str:
    return tempfile.mkdtemp(prefix="flowmart-load-")


def test_csv_export_is_typed_not_unpivoted(spark):
    path = os.path.join(_folder(), "stock.csv")
    with open(path, "w") as fh:
        fh.write(CSV)
    df = ingest_jobs.load_stock(spark, path, name="stock_from_csv")
    types = dict(df.dtypes)
    assert types["year"] == "bigint" and types["total"] == "double"
    assert types["destination_code"] == "double"
    assert sorted((r.destination, r.year, r.total) for r in df.collect()) == \
        [("Chile", 2020, 300.0), ("Japan", 2024, None)]


def test_zip_export(spark):
    path = os.path.join(_folder(), "stock.zip")
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("readme.txt", "x")
        zf.writestr("stock.CSV", CSV.split("\n", 3)[3])
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())
    df = ingest_jobs.load_stock(spark, path, name="stock_from_zip")
    assert df.count() == 2 and dict(df.dtypes)["year"] == "bigint"


def test_workbook_and_legacy_suffix(spark):
    folder = _folder()
    path = os.path.join(folder, "book.xlsx")
    _workbook(path, "Table 1")
    df = ingest_jobs.load_stock(spark, path, name="stock_from_book")
    assert df.columns == ["destination", "destination_code", "origin", "origin_code", "coverage",
                          "data_type", "year", "total", "male", "female", "sheet_name"]
    with pytest.raises(ValueError, match="xls"):
        ingest_jobs.load_stock(spark, os.path.join(folder, "old.xls"))


def test_files_of_all_kinds_in_one_table(spark):
    folder = _folder()
    _workbook(os.path.join(folder, "book.xlsx"), "Table 1")
    with open(os.path.join(folder, "stock.csv"), "w") as fh:
        fh.write(CSV)
    with zipfile.ZipFile(os.path.join(folder, "stock.zip"), "w") as zf:
        zf.writestr("stock.csv", CSV)
    files = [os.path.join(folder, f) for f in ("book.xlsx", "stock.csv", "stock.zip")]
    df = ingest_jobs.load_stock_files(spark, files, name="stock_from_all")
    assert sorted((r.destination, r.destination_code, r.year, r.total, r.coverage) for r in df.collect()) == sorted(
        [("Chile", "152", 2020, 300.0, None), ("Japan", "392.0", 2024, None, None)] * 2)
    with pytest.raises(ValueError, match="no stock reader"):
        ingest_jobs.load_stock_files(spark, [os.path.join(folder, "old.xls")])
