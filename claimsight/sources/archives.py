"""ZIP archives of quarterly ledgers, stored as rows ``(url, modified, payload)``.

Each archive is cut into its members by the member list at its end, and the
still compressed members are dealt to tasks, so that one large archive uses
many cores.  Members are unpacked and streamed out as rows in bounded batches.
Text members are ``;``-separated Latin-1 with a header row; spreadsheet members
are XLSX workbooks whose first sheet is read.  Columns are bound by header
name, never by position.

A damaged archive or member gives no lines and a reason, and affects no other:
``not_zip``, ``incomplete`` (the member list is missing), ``corrupt`` (a member
cannot be unpacked or fails its checksum), ``unclosed_quote``.
"""

from __future__ import annotations

import csv
import io
import sys
import zipfile
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsight.operators.ledger import LEDGER_COLUMNS
from claimsight.sources.workbook import plain_number, serial_date, sheet_rows

TEXT_SUFFIXES = (".csv", ".txt")
SHEET_SUFFIXES = (".xlsx",)
BATCH_ROWS = 10_000
#: Follows the last line of a text, where only an unclosed quote can swallow it.
_END = "\x03end of text"

MEMBER_SCHEMA = "url string, modified timestamp, member_index int, member string, size bigint, kind string"
LAYOUT_SCHEMA = ("url string, modified timestamp, member_index int, member string, header array<string>, "
                 "usable boolean, reason string")
LINE_SCHEMA = ("url string, modified timestamp, member_index int, member string, line bigint, "
               + ", ".join(f"{c} string" for c in LEDGER_COLUMNS) + ", final_is_number boolean")


class UnclosedQuoteError(ValueError):
    """A quoted field runs to the end of its text."""


def member_kind(name: str) -> str:
    """``text`` for .csv/.txt, ``sheet`` for .xlsx (any case), else ``other``."""
    lower = name.lower()
    if lower.endswith(TEXT_SUFFIXES):
        return "text"
    if lower.endswith(SHEET_SUFFIXES):
        return "sheet"
    return "other"


def _text_records(stream, encoding: str = "latin-1") -> Iterator[list[str]]:
    """Records of a delimited member, decoded and parsed as the bytes stream in."""
    csv.field_size_limit(sys.maxsize)
    text = io.TextIOWrapper(stream, encoding=encoding, newline="")
    for record in csv.reader(chain(text, [_END]), delimiter=";", quotechar='"', doublequote=True):
        if record == [_END]:
            return
        if record:
            yield record
    raise UnclosedQuoteError


def member_records(name: str, data) -> tuple[list[str] | None, Iterator[tuple[int, list]]]:
    """Header and data records of one member.

    ``data`` is the member's bytes or a binary stream of them (text members
    are parsed as they stream).  Each record is ``(line, values)`` where
    ``values`` holds ``(text, is_number)`` per header column, or None for an
    empty field or absent cell.  Other members give ``(None, empty)``.
    """
    kind = member_kind(name)
    if kind == "text":
        records = _text_records(io.BytesIO(data) if isinstance(data, bytes) else data)
        header = next(records, None)

        def text_rows():
            for line, rec in enumerate(records, start=1):
                yield line, [((v, False) if v != "" else None) for v in rec]
        return header, text_rows()
    if kind == "sheet":
        rows = sheet_rows(data if isinstance(data, bytes) else data.read())
        first = next(rows, None)
        if first is None:
            return [], iter(())
        width = max(first[1]) + 1 if first[1] else 0
        header = [first[1].get(i, ("", False))[0] for i in range(width)]

        def sheet_data():
            for row_number, cells in rows:
                yield row_number, [cells.get(i) for i in range(width)]
        return header, sheet_data()
    return None, iter(())


def _ledger_value(column: str, cell) -> str | None:
    if cell is None:
        return None
    text, is_number = cell
    if not is_number:
        return text
    return serial_date(text) if column == "DATA" else plain_number(text)


_PACKED_SCHEMA = ("url string, modified timestamp, member_index int, member string, reason string, size bigint, "
                  "method int, crc bigint, packed binary")


def _cut(payload: bytes) -> Iterator[tuple]:
    """``(index, name, reason, size, method, checksum, packed bytes)`` of each member, or one row with the reason."""
    try:
        members = zipfile.ZipFile(io.BytesIO(payload)).infolist()
    except (zipfile.BadZipFile, ValueError, OSError, NotImplementedError):
        reason = "incomplete" if payload.startswith(b"PK") else "not_zip"
        yield None, None, reason, None, None, None, None
        return
    if not members:
        yield None, None, "no_members", None, None, None, None
    for index, info in enumerate(members):
        head = payload[info.header_offset:info.header_offset + 30]
        start = info.header_offset + 30 + int.from_bytes(head[26:28], "little") + int.from_bytes(head[28:30], "little")
        encrypted = "corrupt" if info.flag_bits & 1 else None
        yield (index, info.filename, encrypted, info.file_size, info.compress_type, info.CRC,
               payload[start:start + info.compress_size])


def _cut_archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for url, modified, payload in zip(pdf["url"], pdf["modified"], pdf["payload"]):
            yield pd.DataFrame([(url, modified, *member) for member in _cut(payload)],
                               columns=[part.split()[0] for part in _PACKED_SCHEMA.split(", ")])


def _packed_members(archives: DataFrame) -> DataFrame:
    """Every member, still compressed, and one row with a reason for each archive without readable members."""
    return archives.select("url", "modified", "payload").mapInPandas(_cut_archives, _PACKED_SCHEMA)


def _dealt_members(archives: DataFrame) -> DataFrame:
    """The members of all archives, spread over the tasks whatever archive they are from."""
    return _packed_members(archives).repartition("url", "modified", "member_index")


def _unpack(row) -> zipfile.ZipExtFile:
    info = zipfile.ZipInfo(row.member)
    info.file_size, info.compress_size, info.compress_type, info.CRC = (
        int(row.size), len(row.packed), int(row.method), int(row.crc))
    return zipfile.ZipExtFile(io.BytesIO(row.packed), "r", info)


def _damage(row) -> str | None:
    """Why a member cannot be read: it does not unpack to its checksum, or has an unclosed quote or a broken sheet."""
    try:
        size = quotes = 0
        with _unpack(row) as stream:
            while piece := stream.read(1 << 20):
                size, quotes = size + len(piece), quotes + piece.count(b'"')
        if size != row.size:
            return "corrupt"
        kind = member_kind(row.member)
        if kind == "sheet" or (kind == "text" and quotes % 2):  # only an odd quote can be left open
            for _ in member_records(row.member, _unpack(row))[1]:
                pass
    except UnclosedQuoteError:
        return "unclosed_quote"
    except Exception:  # whatever a damaged member makes the readers raise, it must not stop the others
        return "corrupt"
    return None


def list_members(archives: DataFrame) -> DataFrame:
    """One row per member of every archive row: index, name, uncompressed size and kind."""
    name = F.lower("member")
    kind = F.when(name.rlike(r"\.(csv|txt)$"), "text").when(name.endswith(".xlsx"), "sheet").otherwise("other")
    return _packed_members(archives).filter("member_index is not null").select(
        "url", "modified", "member_index", "member", "size", kind.alias("kind"))


def _layout(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    cols = ["url", "modified", "member_index", "member", "header", "usable", "reason"]
    for pdf in batches:
        out = []
        for row in pdf.itertuples():
            header, reason = None, row.reason
            if reason is None:
                reason = _damage(row)
            if reason is None and member_kind(row.member) == "other":
                reason = "format"
            if reason is None:
                header, rows = member_records(row.member, _unpack(row))
                header = list(header or [])
                if any(c not in header for c in LEDGER_COLUMNS):
                    reason = "missing_columns"
                elif next(rows, None) is None:
                    reason = "no_rows"
            index = None if pd.isna(row.member_index) else int(row.member_index)
            out.append((row.url, row.modified, index, row.member, header, reason is None, reason))
        found = pd.DataFrame(out, columns=cols)
        yield found.astype({"member_index": "Int32"})


def member_layout(archives: DataFrame) -> DataFrame:
    """Per member: its header and whether it reads as a ledger, with the first reason it does not.

    An archive that cannot be opened or has no members gives one row without a member.
    """
    return _dealt_members(archives).mapInPandas(_layout, LAYOUT_SCHEMA)


def _lines(require_all: bool, kinds: tuple[str, ...], sheet_row_numbers: bool = False):
    cols = ["url", "modified", "member_index", "member", "line", *LEDGER_COLUMNS, "final_is_number"]
    final_pos = LEDGER_COLUMNS.index("VL_SALDO_FINAL")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for member in pdf.itertuples():
                if member.reason or member_kind(member.member) not in kinds or _damage(member):
                    continue
                header, rows = member_records(member.member, _unpack(member))
                header = list(header or [])
                if require_all and any(c not in header for c in LEDGER_COLUMNS):
                    continue
                where = [header.index(c) if c in header else None for c in LEDGER_COLUMNS]
                out = []
                numbered = member_kind(member.member) == "sheet" and sheet_row_numbers
                for position, (row_number, values) in enumerate(rows, start=1):
                    line = row_number if numbered else position
                    cells = [values[i] if i is not None and i < len(values) else None for i in where]
                    final = cells[final_pos]
                    out.append((member.url, member.modified, int(member.member_index), member.member, line,
                                *[_ledger_value(c, cell) for c, cell in zip(LEDGER_COLUMNS, cells)],
                                bool(final is not None and final[1])))
                    if len(out) >= BATCH_ROWS:
                        yield pd.DataFrame(out, columns=cols)
                        out = []
                if out:
                    yield pd.DataFrame(out, columns=cols)
    return run


def ledger_lines_of(archives: DataFrame) -> DataFrame:
    """Data lines of every readable ledger member (.csv/.txt/.xlsx having all six columns).

    ``line`` is the 1-based position among the member's data rows; values
    are text as read, NULL when empty; ``final_is_number`` marks a closing
    amount stored as a number in a workbook.
    """
    return _dealt_members(archives).mapInPandas(_lines(True, ("text", "sheet")), LINE_SCHEMA)


def spreadsheet_rows_of(archives: DataFrame) -> DataFrame:
    """Rows of every XLSX member's first sheet, ledger columns by header name (NULL when absent).

    ``line`` is the sheet row number.
    """
    return _dealt_members(archives).mapInPandas(_lines(False, ("sheet",), sheet_row_numbers=True), LINE_SCHEMA)
