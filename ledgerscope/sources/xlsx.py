"""Spreadsheet workbooks (XLSX) read into one table of sheet rows.

Spark has no XLSX source. A workbook is a zip of XML parts, so each one is
parsed whole in one task, row by row with a streaming parser, and comes out in
bounded Arrow batches. Stored cell values are read, never formulas.

Each output row is one sheet row with ``sheet_idx`` (order in the workbook),
``row_idx`` (the sheet's row number less one) and ``cells``, one
``struct<text, num>`` per column up to the row's last written cell. Text cells
(shared, inline or formula strings) fill ``text``; numbers and booleans fill
``num``; empty cells have neither. Rows the sheet does not write are absent, and
a written row without cells comes out with no cells.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import CELL

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")
BATCH_ROWS = 10_000


def is_workbook(content: Column) -> Column:
    """Whether a file's bytes are a whole XLSX workbook.

    Its zip must name the workbook part and have its closing record, which a
    download that broke off lacks. Nothing is unpacked.
    """
    marks = (b"xl/workbook.xml", b"PK\x05\x06")
    found = F.startswith(content, F.lit(b"PK\x03\x04"))
    for mark in marks:
        found = found & F.contains(content, F.lit(mark))
    return F.coalesce(found, F.lit(False))


def _column_index(ref: str) -> int:
    idx = 0
    for ch in ref:
        idx = idx * 26 + (ord(ch) - 64)
    return idx - 1


def _text_of(node) -> str:
    """Text of a string item: plain ``t`` or the runs of rich text, without reading aids."""
    runs = [node, *node.iterfind(f"{_MAIN}r")]
    return "".join(t.text or "" for run in runs for t in run.iterfind(f"{_MAIN}t"))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    out = []
    with zf.open("xl/sharedStrings.xml") as fh:
        for _, el in ET.iterparse(fh):
            if el.tag == f"{_MAIN}si":
                out.append(_text_of(el))
                el.clear()
    return out


def _sheet_parts(zf: zipfile.ZipFile) -> list[str]:
    """Worksheet part names in workbook order."""
    book = ET.fromstring(zf.read("xl/workbook.xml"))
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    parts = []
    for sheet in book.iter(f"{_MAIN}sheet"):
        t = target.get(sheet.get(f"{_REL}id"), "")
        parts.append(t.lstrip("/") if t.startswith("/") else posixpath.normpath(posixpath.join("xl", t)))
    return parts


def _cell_value(c, shared: list[str]) -> tuple[str | None, float | None]:
    kind = c.get("t", "n")
    if kind == "inlineStr":
        node = c.find(f"{_MAIN}is")
        return (_text_of(node) if node is not None else None), None
    v = c.find(f"{_MAIN}v")
    if v is None or v.text is None:
        return None, None
    if kind == "s":
        return shared[int(v.text)], None
    if kind in ("str", "e"):
        return v.text, None
    if kind == "b":
        return None, float(v.text)
    try:
        return None, float(v.text)
    except ValueError:
        return v.text, None


def _sheet_rows(zf: zipfile.ZipFile, part: str, shared: list[str]) -> Iterator[tuple[int, list]]:
    next_row = 0
    with zf.open(part) as fh:
        for _, el in ET.iterparse(fh):
            if el.tag != f"{_MAIN}row":
                continue
            r = el.get("r")
            row_idx = int(r) - 1 if r else next_row
            cells: list = []
            for c in el.iter(f"{_MAIN}c"):
                ref = _CELL_REF.match(c.get("r") or "")
                col = _column_index(ref.group(1)) if ref else len(cells)
                cells.extend([(None, None)] * (col - len(cells)))
                cells.append(_cell_value(c, shared))
            yield row_idx, cells
            next_row = row_idx + 1
            el.clear()


def workbook_rows_of(content: bytes) -> Iterator[tuple[int, int, list]]:
    """``(sheet_idx, row_idx, cells)`` of one workbook, in sheet then row order."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = _shared_strings(zf)
        for sheet_idx, part in enumerate(_sheet_parts(zf)):
            for row_idx, cells in _sheet_rows(zf, part, shared):
                yield sheet_idx, row_idx, cells


def _rows_batch(file: pa.RecordBatch, names: list[str], rows: list[tuple[int, int, list]]) -> pa.RecordBatch:
    """Sheet rows of one file, each with the file's other columns."""
    offsets, texts, numbers = [0], [], []
    for _, _, cells in rows:
        for text, number in cells:
            texts.append(text)
            numbers.append(number)
        offsets.append(len(texts))
    cells = pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(numbers, pa.float64())], ["text", "num"])
    repeated = [file[name].take(pa.array([0] * len(rows), pa.int32())) for name in names]
    return pa.RecordBatch.from_arrays(
        [*repeated, pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.int32()),
         pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), cells)], [*names, "sheet_idx", "row_idx", "cells"])


def parse_workbooks(files: DataFrame, content: str = "content") -> DataFrame:
    """One row per sheet row of every workbook in ``files``.

    ``files`` has one row per file with its bytes in ``content``; its other
    columns are repeated on each of the file's sheet rows. Files that are no
    workbook give nothing. Files are dealt out to as many tasks as the session
    has shuffle partitions, or one for each file if there are fewer, since
    parsing takes far longer than moving the packed bytes.
    """
    names = [name for name in files.columns if name != content]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                file, rows = batch.slice(i, 1), []
                for row in workbook_rows_of(file[content][0].as_py()):
                    rows.append(row)
                    if len(rows) >= BATCH_ROWS:
                        yield _rows_batch(file, names, rows)
                        rows = []
                if rows:
                    yield _rows_batch(file, names, rows)

    tasks = max(1, min(files.count(), int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    schema = ", ".join(f"`{name}` {files.schema[name].dataType.simpleString()}" for name in names)
    return files.where(is_workbook(F.col(content))).repartition(tasks).mapInArrow(
        parse, f"{schema}, sheet_idx int, row_idx int, cells array<{CELL}>")


def read_workbook_files(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """The sheet rows of every workbook in ``folder``; ``source_id`` is the file
    name without its extension."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    name = F.element_at(F.split("path", "/"), -1)
    return parse_workbooks(files.select(F.regexp_replace(name, r"\.[^.]*$", "").alias("source_id"), "content"))
