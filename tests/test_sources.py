"""Readers on small files the tests write, including odd cases."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

import pytest

from flowmart.sources import archives, clean_csv
from tests.conftest import normalize


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="flowmart-src-")


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


# ---- CSV trees -------------------------------------------------------------


# ---- junk before the header --------------------------------------------------

def test_clean_csv_header_after_junk(spark):
    path = _write(f"{_tmp()}/stock.csv",
                  "\n,,\na,b,c\n1,,\"x\"\n\n,,\n2,3,\n")
    df = clean_csv.read_clean_csv(spark, path, min_cells=1)
    assert df.columns == ["a", "b", "c"]
    rows = normalize([tuple(r) for r in df.collect()])
    assert rows == normalize([("1", "", "x"), ("", "", ""), ("2", "3", "")])


def test_clean_csv_short_line_and_title(spark):
    path = _write(f"{_tmp()}/stock.csv", "Title of the export\n\n,,\na,b,c,d\n,,\n5,6,7,8\n")
    df = clean_csv.read_clean_csv(spark, path, min_cells=2)
    rows = normalize([tuple(r) for r in df.collect()])
    assert rows == normalize([("", "", "", None), ("5", "6", "7", "8")])


def test_clean_csv_with_wrapped_cells(spark):
    path = _write(f"{_tmp()}/stock.csv", "Title\n\n,,\na, b,c,d\n,,\n\n\"5\n,5\", \" x\",,8\n\"\",,\"say \"\"\n\"\"\",1\n")
    rows = normalize([tuple(r) for r in clean_csv.read_clean_csv(spark, path, min_cells=2).collect()])
    assert rows == normalize([("", "", "", None), ("5\n,5", " x", "", "8"), ("", "", 'say "\n"', "1")])
    emptied = clean_csv.read_clean_csv(spark, path, empty_as=None, min_cells=2).collect()
    assert normalize(map(tuple, emptied)) == normalize(
        [(None,) * 4, ("5\n,5", " x", None, "8"), (None, None, 'say "\n"', "1")])


def test_clean_csv_with_one_column(spark):
    path = _write(f"{_tmp()}/one.csv", "\nname\nx\n\ny\n")
    df = clean_csv.read_clean_csv(spark, path)
    assert (df.columns, sorted(r[0] for r in df.collect())) == (["name"], ["x", "y"])


def test_clean_csv_without_header_fails(spark):
    path = _write(f"{_tmp()}/empty.csv", "\n,,\n , \n")
    with pytest.raises(ValueError):
        clean_csv.read_clean_csv(spark, path, min_cells=1)


def test_infer_types(spark):
    path = _write(f"{_tmp()}/t.csv", "i,d,s,e\n1,1.5,x,\n2,128.0,y,\n,3,\" z\",\n")
    df = clean_csv.read_typed_csv(spark, path)
    assert dict(df.dtypes) == {"i": "bigint", "d": "double", "s": "string", "e": "string"}
    assert sorted(r.s for r in df.collect()) == [" z", "x", "y"]
    path = _write(f"{_tmp()}/t.csv", "h,n,i,e,f\n0x1p3,NaN,Infinity,1e3,.5\n3,3,3,3,12.\n")
    assert [kind for _, kind in clean_csv.read_typed_csv(spark, path).dtypes] == ["string"] * 3 + ["double"] * 2


# ---- ZIP archives --------------------------------------------------------------

def _zip(path: str, members: list[tuple[str, str]]) -> None:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members:
            zf.writestr(name, text)
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


def test_zip_takes_first_csv_member_any_case(spark):
    root = _tmp()
    _zip(f"{root}/one.zip", [("notes.txt", "x"), ("b.CSV", 'Coub,number\n"BRA",""\n'),
                             ("a.csv", 'coub\n"NO"\n')])
    rows = archives.read_zipped_csvs(spark, root, ["coub", "number", "sex"]).collect()
    assert [tuple(r) for r in rows] == [("one.zip", "BRA", "", None)]


def test_zip_without_csv_fails(spark):
    root = _tmp()
    _zip(f"{root}/bad.zip", [("notes.txt", "x")])
    with pytest.raises(Exception, match="no .csv member"):
        archives.read_zipped_csvs(spark, root, ["coub"]).collect()


# ---- workbooks -----------------------------------------------------------------

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _workbook(path: str, sheet: str = "Data") -> None:
    """Two sheets; the one named `sheet` uses shared strings, inline strings, entities,
    formulas, an omitted cell, an empty row and 33 columns."""
    sheet_data = (
        f'<worksheet {_NS}><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c></row>'
        '<row r="2"><c r="A2" t="s"><v>1</v></c><c r="C2" t="inlineStr"><is><t>a &amp; b</t></is></c>'
        '<c r="D2"><f>1+1</f><v>2</v></c><c r="AG2" t="inlineStr"><is><t>far</t></is></c></row>'
        '<row r="3"/>'
        '<row r="4" spans="1:3"><c r="B4" s="1"><v>12.5</v></c>'
        '<c r="C4" t="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r></is></c></row>'
        '</sheetData></worksheet>')
    other = f'<worksheet {_NS}><sheetData><row r="2"><c r="A2"><v>9</v></c></row></sheetData></worksheet>'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", (
            f'<workbook {_NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="Other" sheetId="1" r:id="rId2"/>'
            f'<sheet name="{sheet}" sheetId="2" r:id="rId1"/></sheets></workbook>'))
        zf.writestr("xl/_rels/workbook.xml.rels", (
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="x" Target="worksheets/data.xml"/>'
            '<Relationship Id="rId2" Type="x" Target="/xl/worksheets/other.xml"/></Relationships>'))
        zf.writestr("xl/sharedStrings.xml", (
            f'<sst {_NS}><si><t>header</t></si><si><r><t>Bra</t></r><r><t>zil</t></r></si></sst>'))
        zf.writestr("xl/worksheets/data.xml", sheet_data)
        zf.writestr("xl/worksheets/other.xml", other)
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


def test_typed_csv_with_other_delimiter(spark):
    path = _write(f"{_tmp()}/t.csv", "a;b\n1;x\n2;y\n")
    df = clean_csv.read_typed_csv(spark, path, sep=";")
    assert dict(df.dtypes) == {"a": "bigint", "b": "string"}
