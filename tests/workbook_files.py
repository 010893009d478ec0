"""Writes sheet rows as XLSX workbooks, for the tests of the reader.

Texts are shared strings, numbers are values, and empty cells stay as empty cell
elements.
"""

import io
import zipfile
from xml.sax.saxutils import escape

import pandas as pd

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _col(i):
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _text(s):
    return escape(s).replace("\r", "&#13;")


def workbook_bytes(rows: pd.DataFrame) -> bytes:
    """An XLSX file holding ``rows`` (sheet_idx, row_idx, cells) of one source."""
    shared, index = [], {}
    sheets = []
    for sheet_idx in range(int(rows["sheet_idx"].max()) + 1):
        part = rows[rows["sheet_idx"] == sheet_idx].sort_values("row_idx")
        out = []
        for row_idx, cells in zip(part["row_idx"], part["cells"]):
            r = int(row_idx) + 1
            cs = []
            for k, cell in enumerate(cells):
                ref = f"{_col(k)}{r}"
                if cell["text"] is not None:
                    if cell["text"] not in index:
                        index[cell["text"]] = len(shared)
                        shared.append(cell["text"])
                    cs.append(f'<c r="{ref}" t="s"><v>{index[cell["text"]]}</v></c>')
                elif cell["num"] is not None:
                    cs.append(f'<c r="{ref}"><v>{repr(float(cell["num"]))}</v></c>')
                else:
                    cs.append(f'<c r="{ref}"/>')
            out.append(f'<row r="{r}">{"".join(cs)}</row>')
        sheets.append(f'<?xml version="1.0" encoding="UTF-8"?><worksheet {_NS}><sheetData>{"".join(out)}'
                      f'</sheetData></worksheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("[Content_Types].xml", '<?xml version="1.0" encoding="UTF-8"?><Types '
                    'xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        zf.writestr("xl/workbook.xml", f'<?xml version="1.0" encoding="UTF-8"?><workbook {_NS} {_RNS}><sheets>'
                    + "".join(f'<sheet name="S{i}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i in range(len(sheets)))
                    + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels", '<?xml version="1.0" encoding="UTF-8"?><Relationships '
                    'xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                    + "".join(f'<Relationship Id="rId{i + 1}" Type="worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                              for i in range(len(sheets))) + "</Relationships>")
        for i, body in enumerate(sheets):
            zf.writestr(f"xl/worksheets/sheet{i + 1}.xml", body)
        zf.writestr("xl/sharedStrings.xml", f'<?xml version="1.0" encoding="UTF-8"?><sst {_NS}>'
                    + "".join(f'<si><t xml:space="preserve">{_text(s)}</t></si>' for s in shared) + "</sst>")
    return buf.getvalue()


def workbook_table(rows):
    """One row per source with its sheet rows written as a workbook."""
    sheets = rows.toPandas().groupby("source_id")
    return rows.sparkSession.createDataFrame([(name, workbook_bytes(part)) for name, part in sheets], "source_id string, content binary")
