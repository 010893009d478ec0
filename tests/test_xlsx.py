"""The workbook reader on a small hand-written XLSX file (made-up content)."""

import zipfile

import pytest

from helpers import DATA_DIR
from ledgerscope.sources.xlsx import parse_workbooks, read_workbook_files
from ledgerscope.tables import read_table
from workbook_files import workbook_table

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def write_book(path):
    sheet1 = (f'<worksheet {NS}><sheetData>'
              '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1"><v>12.5</v></c></row>'
              '<row r="3"><c r="B3" t="inlineStr"><is><t> texto </t></is></c><c r="C3" t="b"><v>1</v></c>'
              '<c r="D3"/></row>'
              '<row r="4"/>'
              '</sheetData></worksheet>')
    sheet2 = (f'<worksheet {NS}><sheetData><row r="2"><c r="A2" t="s"><v>1</v></c>'
              '<c r="B2" t="str"><v>calc</v></c></row></sheetData></worksheet>')
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {NS} {RNS}><sheets><sheet name="A" sheetId="1" r:id="rId2"/>'
                    '<sheet name="B" sheetId="2" r:id="rId1"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    '<Relationship Id="rId1" Target="worksheets/second.xml"/>'
                    '<Relationship Id="rId2" Target="/xl/worksheets/first.xml"/></Relationships>')
        zf.writestr("xl/worksheets/first.xml", sheet1)
        zf.writestr("xl/worksheets/second.xml", sheet2)
        zf.writestr("xl/sharedStrings.xml", f'<sst {NS}><si><t>Nome</t></si><si><r><t>Ri</t></r><r><t>co</t></r></si></sst>')


def test_reads_sheets_rows_and_cells(spark, scratch):
    write_book(f"{scratch}/1234.xlsx")
    rows = {(r["source_id"], r["sheet_idx"], r["row_idx"]): [tuple(c) for c in r["cells"]]
            for r in read_workbook_files(spark, scratch).collect()}
    assert rows == {
        ("1234", 0, 0): [("Nome", None), (None, None), (None, 12.5)],
        ("1234", 0, 2): [(None, None), (" texto ", None), (None, 1.0), (None, None)],
        ("1234", 0, 3): [],
        ("1234", 1, 1): [("Rico", None), ("calc", None)],
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_round_trip(spark, folder):
    want = read_table(spark, f"{DATA_DIR}/{folder}", "workbook_rows").drop("file_seq")
    got = parse_workbooks(workbook_table(want))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_other_files_are_skipped(spark, scratch):
    write_book(f"{scratch}/whole.xlsx")
    whole = open(f"{scratch}/whole.xlsx", "rb").read()
    # Made-up files: a document, a download that broke off, an empty and a missing one.
    files = [(1, whole), (2, b"%PDF-1.4 xl/workbook.xml"), (3, whole[:-30]), (4, b""), (5, None)]
    rows = parse_workbooks(spark.createDataFrame(files, "fetch_id long, content binary")).collect()
    assert {r["fetch_id"] for r in rows} == {1} and len(rows) == 4
