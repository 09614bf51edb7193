"""Checks of the inputs before an ingest run, on files and on the source tables."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

import pytest

from flowmart.plans import ingest_jobs
from flowmart.session import store_path
from flowmart.sources.tables import read_table, write_table
from tests.test_sources import _workbook, _write


def _census(files: dict[str, str]) -> str:
    root = tempfile.mkdtemp(prefix="flowmart-pre-")
    for name, text in files.items():
        _write(f"{root}/2000/{name}", text)
    return root


def _books(sheet: str) -> str:
    """A folder with one workbook that has a sheet of that name, without rows after a stock header."""
    root = tempfile.mkdtemp(prefix="flowmart-pre-")
    _workbook(f"{root}/book.xlsx", sheet)
    return root


def _archive(path: str, text: str, member: str = "stock.csv") -> None:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("readme.txt", "x")
        zf.writestr(member, text)
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


def test_archives_share_their_types_and_equal_plain_exports(spark):
    header = "destination,destination_code,origin,origin_code,year,total\n"
    texts = ["Title\n\n" + header + '"Chile,\nsouth",152,Peru,604,2020,3\n',
             "Title\n\n" + header + 'Japan,"","",BRA,2024,1.5\n,,,,,\n']
    root = tempfile.mkdtemp(prefix="flowmart-zip-")
    for i, text in enumerate(texts):
        _archive(f"{root}/{i}.zip", text)
    loaded = ingest_jobs.stock_archive_load(spark, root, "stock_archives")
    types = dict(loaded.dtypes)
    assert (types["destination_code"], types["origin_code"], types["total"]) == ("bigint", "string", "double")
    found = {(r.destination, r.destination_code, r.origin, r.origin_code, r.year, r.total) for r in loaded.collect()}
    assert found == {("Chile,\nsouth", 152, "Peru", "604", 2020, 3.0), ("Japan", None, None, "BRA", 2024, 1.5), (None,) * 6}
    plain = set()
    for i, text in enumerate(texts):
        rows = ingest_jobs.stock_csv_load(spark, _write(f"{root}/{i}.csv", text), "stock_plain").collect()
        plain |= {tuple(None if v is None else str(v).removesuffix(".0") for v in r) for r in rows}
    assert plain == {tuple(None if v is None else str(v).removesuffix(".0") for v in r) for r in found}

    _archive(f"{root}/bad.zip", "x", "notes.txt")
    with pytest.raises(Exception, match="no .csv member"):
        ingest_jobs.stock_archive_load(spark, root, "stock_archives")
    assert read_table(spark, "stock_archives").count() == 3
    assert os.path.isdir(store_path(spark, "stock_archives"))
