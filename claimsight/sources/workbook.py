"""Reading the first sheet of an XLSX workbook with the standard library.

Used inside Spark tasks on one workbook at a time; rows are streamed with
``iterparse`` so a large sheet is never held whole as a tree.
"""

from __future__ import annotations

import datetime as _dt
import io
import posixpath
import zipfile
from collections.abc import Iterator
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree as ET

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_DOC_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"
# Day zero of spreadsheet serial dates (the 1900 date system).
SERIAL_EPOCH = _dt.date(1899, 12, 30)


def _first_sheet_path(book: zipfile.ZipFile) -> str:
    workbook = ET.fromstring(book.read("xl/workbook.xml"))
    sheet = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
    rel_id = sheet.get(f"{_DOC_REL}id")
    target = "worksheets/sheet1.xml"
    if "xl/_rels/workbook.xml.rels" in book.namelist():
        rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.iter(f"{_PKG_REL}Relationship"):
            if rel.get("Id") == rel_id:
                target = rel.get("Target")
    if target.startswith("/"):
        return target.lstrip("/")
    return posixpath.normpath(posixpath.join("xl", target))


def _shared_strings(book: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in book.namelist():
        return []
    root = ET.fromstring(book.read("xl/sharedStrings.xml"))
    return ["".join(t.text or "" for t in si.iter(f"{_MAIN}t")) for si in root.iter(f"{_MAIN}si")]


def _column_index(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


def plain_number(text: str) -> str:
    """A numeric cell in plain decimal notation, without exponent or trailing zeros."""
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return text
    if value == value.to_integral_value():
        return format(value.quantize(Decimal(1)), "f")
    return format(value.normalize(), "f")


def serial_date(text: str) -> str:
    """A serial day count as ``yyyy-MM-dd``."""
    days = int(Decimal(text.strip()).to_integral_value(rounding="ROUND_FLOOR"))
    return (SERIAL_EPOCH + _dt.timedelta(days=days)).isoformat()


def sheet_rows(payload: bytes) -> Iterator[tuple[int, dict[int, tuple[str, bool]]]]:
    """Rows of the first sheet: ``(row number, {column: (text, is_number)})``.

    Absent cells are absent from the mapping; shared and inline strings are
    resolved; numeric cells keep their stored text and are flagged.
    """
    book = zipfile.ZipFile(io.BytesIO(payload))
    strings = _shared_strings(book)
    with book.open(_first_sheet_path(book)) as sheet:
        running = 0
        for _, elem in ET.iterparse(sheet, events=("end",)):
            if elem.tag != f"{_MAIN}row":
                continue
            running = int(elem.get("r") or running + 1)
            cells: dict[int, tuple[str, bool]] = {}
            for pos, c in enumerate(elem.iter(f"{_MAIN}c")):
                ref = c.get("r")
                col = _column_index(ref) if ref else pos
                kind = c.get("t")
                v = c.find(f"{_MAIN}v")
                if kind == "inlineStr":
                    cells[col] = ("".join(t.text or "" for t in c.iter(f"{_MAIN}t")), False)
                elif kind == "s" and v is not None:
                    cells[col] = (strings[int(v.text)], False)
                elif kind in ("str", "e") and v is not None:
                    cells[col] = (v.text or "", False)
                elif kind == "b" and v is not None:
                    cells[col] = ("TRUE" if v.text == "1" else "FALSE", False)
                elif v is not None and v.text is not None:
                    cells[col] = (v.text, True)
            elem.clear()
            yield running, cells
