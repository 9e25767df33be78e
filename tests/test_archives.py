"""ZIP archives with text and workbook members, built here byte by byte."""

import datetime as dt
import io
import zipfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from claimsight.operators.ledger import LEDGER_COLUMNS
from claimsight.plans.archives import (
    archive_damage_report,
    archive_version_changes,
    parse_archive_ledgers,
    read_spreadsheet_members,
)
from claimsight.sources.archives import ledger_lines_of, list_members, member_layout

HEADER = "DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL"


def zip_of(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def workbook(rows: list[list], shared: list[str]) -> bytes:
    """A minimal one-sheet XLSX; cells are (kind, value) with kind 's', 'n' or 'inline', None for absent."""
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"
    sheet_rows = []
    for r, row in enumerate(rows, start=1):
        cells = []
        for c, cell in enumerate(row):
            if cell is None:
                continue
            ref = f"{chr(65 + c)}{r}"
            kind, value = cell
            if kind == "s":
                cells.append(f'<c r="{ref}" t="s"><v>{value}</v></c>')
            elif kind == "n":
                cells.append(f'<c r="{ref}"><v>{value}</v></c>')
            else:
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>')
        sheet_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    strings = "".join(f"<si><t>{s}</t></si>" for s in shared)
    return zip_of({
        "[Content_Types].xml": b"<Types/>",
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="A" sheetId="1" '
                           f'r:id="rId7"/></sheets></workbook>'.encode(),
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{pkg}"><Relationship Id="rId7" Type="ws" '
                                      f'Target="worksheets/dados.xml"/></Relationships>'.encode(),
        "xl/sharedStrings.xml": f'<sst xmlns="{main}">{strings}</sst>'.encode("utf-8"),
        "xl/worksheets/dados.xml": f'<worksheet xmlns="{main}"><sheetData>{"".join(sheet_rows)}</sheetData>'
                                   f'</worksheet>'.encode("utf-8"),
    })


# Invented ledger members covering the layouts archives come in.
CRLF_TEXT = (HEADER + "\r\n2025-01-01;100001;411;\"SAÚDE \"\"X\"\"; Y\";0,00;1.000,00\r\n"
             "2025-01-01;100002;411;\"linha\nquebrada\";;2,50\r\n").encode("latin-1")
REORDERED = ("REG_ANS;DATA;VL_SALDO_FINAL;VL_SALDO_INICIAL;DESCRICAO;CD_CONTA_CONTABIL\n"
             "100003;01/04/2025;7,00;0,00;Eventos;4111\n").encode("latin-1")
NO_DESCRICAO = "DATA;REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_INICIAL;VL_SALDO_FINAL\n2025-01-01;1;411;0;1\n".encode()
SHEET = workbook([
    [("s", 0), ("s", 1), ("s", 2), ("s", 3), ("s", 4), ("s", 5)],
    [("n", 45658), ("inline", "100004"), ("n", 411), ("s", 6), None, ("n", "1234.5000")],
    [("inline", "2025-01-01"), ("inline", "100005"), ("inline", "4111"), ("inline", "Eventos"), ("inline", "0,00"),
     ("inline", "3,00")],
], ["DATA", "REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO", "VL_SALDO_INICIAL", "VL_SALDO_FINAL", "Eventos Ç"])

# A workbook whose shared string is split into formatted runs.
RICH = zip_of({
    "xl/workbook.xml": b'<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheets>'
                       b'<sheet name="A" sheetId="1"/></sheets></workbook>',
    "xl/sharedStrings.xml": '<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><si><r><t>EVEN'
                            '</t></r><r><t>TOS</t></r></si></sst>'.encode(),
    "xl/worksheets/sheet1.xml": ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                                 '<sheetData><row r="1">'
                                 + "".join(f'<c r="{chr(65 + i)}1" t="inlineStr"><is><t>{h}</t></is></c>'
                                           for i, h in enumerate(HEADER.split(";")))
                                 + '</row><row r="3"><c r="A3" t="inlineStr"><is><t>2024-10-01</t></is></c>'
                                 '<c r="B3"><v>7</v></c><c r="C3" t="inlineStr"><is><t>411</t></is></c>'
                                 '<c r="D3" t="s"><v>0</v></c><c r="F3"><v>1E3</v></c></row>'
                                 '</sheetData></worksheet>').encode(),
})

ARCHIVES = [
    ("https://x.example/2025/1T2025.zip", "2025-05-01 10:00:00", zip_of({"1T2025.csv": CRLF_TEXT, "leia.pdf": b"%PDF"})),
    ("https://x.example/2025/2T2025.zip", "2025-08-01 10:00:00", zip_of({"2T2025.TXT": REORDERED})),
    ("https://x.example/2025/2T2025.zip", "2025-07-01 10:00:00", zip_of({"velho.csv": CRLF_TEXT})),
    ("https://x.example/2025/3T2025.zip", "2025-11-01 10:00:00", zip_of({"3T2025.xlsx": SHEET})),
    ("https://x.example/2025/4T2025.zip", "2026-02-01 10:00:00", zip_of({"4T2025.csv": NO_DESCRICAO})),
    ("https://x.example/2025/vazio.zip", "2026-02-01 10:00:00", zip_of({})),
    ("https://x.example/2024/4T2024.zip", "2025-02-01 10:00:00",
     zip_of({"4T2024.csv": (HEADER + "\n").encode("latin-1"), "rico.xlsx": RICH})),
]


@pytest.fixture(scope="module")
def archives(spark):
    return spark.createDataFrame(ARCHIVES, "url string, modified string, payload binary").withColumn(
        "modified", F.to_timestamp("modified"))


def test_members_listed_with_kind(archives):
    got = {(r.url[-10:], r.member_index, r.member, r.kind) for r in list_members(archives).collect()}
    assert ("1T2025.zip", 1, "leia.pdf", "other") in got
    assert ("2T2025.zip", 0, "2T2025.TXT", "text") in got
    assert ("3T2025.zip", 0, "3T2025.xlsx", "sheet") in got
    assert not any(r[0] == "/vazio.zip" for r in got)


def test_layout_reasons(archives):
    reasons = {(r.url.rsplit("/", 1)[1], r.member): r.reason for r in member_layout(archives).collect()}
    assert reasons[("1T2025.zip", "1T2025.csv")] is None
    assert reasons[("1T2025.zip", "leia.pdf")] == "format"
    assert reasons[("4T2025.zip", "4T2025.csv")] == "missing_columns"
    assert reasons[("vazio.zip", None)] == "no_members"
    assert reasons[("4T2024.zip", "4T2024.csv")] == "no_rows"
    assert reasons[("4T2024.zip", "rico.xlsx")] is None


def test_parse_current_versions(archives):
    rows = {(r.url.rsplit("/", 1)[1], r.member, r.line): r for r in parse_archive_ledgers(archives).collect()}
    quoted = rows[("1T2025.zip", "1T2025.csv", 1)]
    assert quoted.DESCRICAO == 'SAÚDE "X"; Y' and quoted.VL_SALDO_FINAL == "1.000,00"
    broken = rows[("1T2025.zip", "1T2025.csv", 2)]
    assert broken.DESCRICAO == "linha\nquebrada" and broken.VL_SALDO_INICIAL is None
    reordered = rows[("2T2025.zip", "2T2025.TXT", 1)]
    assert (reordered.DATA, reordered.REG_ANS, reordered.CD_CONTA_CONTABIL) == ("01/04/2025", "100003", "4111")
    assert not any(k[1] == "velho.csv" for k in rows)
    sheet = rows[("3T2025.zip", "3T2025.xlsx", 1)]
    assert sheet.DATA == (dt.date(1899, 12, 30) + dt.timedelta(days=45658)).isoformat()
    assert (sheet.CD_CONTA_CONTABIL, sheet.DESCRICAO, sheet.VL_SALDO_INICIAL, sheet.VL_SALDO_FINAL) == (
        "411", "Eventos Ç", None, "1234.5")
    assert not any(k[0] == "4T2025.zip" for k in rows)
    rich = rows[("4T2024.zip", "rico.xlsx", 1)]
    assert (rich.REG_ANS, rich.DESCRICAO, rich.VL_SALDO_INICIAL, rich.VL_SALDO_FINAL) == ("7", "EVENTOS", None, "1000")
    assert len(rows) == 6


def test_spreadsheet_rows_keep_sheet_row_numbers(archives):
    rows = sorted((r.row, r.REG_ANS) for r in read_spreadsheet_members(archives).collect())
    assert rows == [(2, "100004"), (3, "100005"), (3, "7")]


def test_large_member_streams_in_batches(spark):
    # Invented member with more lines than one output batch holds.
    body = "\n".join(f"2025-01-01;{100000 + i % 7};411;Eventos;0,00;{i},00" for i in range(25_003))
    payload = zip_of({"grande.csv": (HEADER + "\n" + body + "\n").encode("latin-1")})
    df = spark.createDataFrame([("https://x.example/g.zip", "2025-05-01 10:00:00", payload)],
                               "url string, modified string, payload binary").withColumn(
        "modified", F.to_timestamp("modified"))
    rows = parse_archive_ledgers(df).select("line", "VL_SALDO_FINAL").collect()
    assert sorted(r.line for r in rows) == list(range(1, 25_004))
    assert {r.line: r.VL_SALDO_FINAL for r in rows}[25_003] == "25002,00"


def test_damage_stays_with_its_archive_or_member(spark):
    header = ";".join(LEDGER_COLUMNS)
    row = "2025-03-31;1;411;{};1;2"
    long_field = "x" * 200_000
    # Made-up members: good ones, one with a very long field, one whose last quote is never closed.
    whole = zip_of({"a.csv": f"{header}\n{row.format(long_field)}\n".encode(), "b.csv": f"{header}\n{row.format('b')}\n".encode(),
                    "open.csv": f'{header}\n{row.format("c")}\n{row.format(chr(34) + "never closed")}\n'.encode()})
    first = 30 + len("a.csv")
    payloads = {"whole": whole, "half": whole[:len(whole) // 2], "page": b"<html>404</html>", "none": zip_of({}), "empty": b"",
                "flipped": whole[:first] + bytes([whole[first] ^ 255]) + whole[first + 1:]}
    archives = spark.createDataFrame([(u, dt.datetime(2025, 1, 1), bytearray(p)) for u, p in payloads.items()],
                                     "url string, modified timestamp, payload binary")
    found = {(r.url, r.member): (r.reason, r.lines) for r in archive_damage_report(archives).collect()}
    assert found == {
        ("whole", "a.csv"): (None, 1), ("whole", "b.csv"): (None, 1), ("whole", "open.csv"): ("unclosed_quote", 0),
        ("half", None): ("incomplete", 0), ("page", None): ("not_zip", 0), ("none", None): ("no_members", 0),
        ("empty", None): ("not_zip", 0), ("flipped", "a.csv"): ("corrupt", 0), ("flipped", "b.csv"): (None, 1),
        ("flipped", "open.csv"): ("unclosed_quote", 0)}
    assert {r.url for r in list_members(archives).collect()} == {"whole", "flipped"}


def test_version_changes_count_repeated_and_moved_lines(spark):
    # Made-up ledger lines: "a" is repeated, and later uploads move lines to other members.
    a, b, c = (f"2025-01-01;{n};411;;0,00;1,00\n" for n in (1, 2, 3))
    text = lambda *lines: (HEADER + "\n" + "".join(lines)).encode()
    uploads = [zip_of({"x.csv": text(a, a, a, b)}), zip_of({"y.csv": text(b), "z.csv": text(a, c)}), b"an error page"]
    uploads += [uploads[2], uploads[0]]
    rows = [("u", dt.datetime(2025, 1, day), "1T2025.zip", data) for day, data in enumerate(uploads, start=1)]
    rows += [("only once", dt.datetime(2025, 1, 1), "1T2025.zip", uploads[0])]
    found = archive_version_changes(spark.createDataFrame(rows, "url string, modified timestamp, archive string, payload binary"))
    assert sorted((r.url, r.modified.day, r.previous_modified.day, r.same_file, r.kept, r.removed, r.added)
                  for r in found.collect()) == [
        ("u", 2, 1, False, 2, 2, 1), ("u", 3, 2, False, 0, 3, 0), ("u", 4, 3, True, 0, 0, 0), ("u", 5, 4, False, 0, 0, 4)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_version_changes_equal_counting_each_pair(spark, request, folder):
    archives = spark.read.parquet(f"{request.getfixturevalue(folder)}/ledger_archives.parquet")
    payloads, lines = defaultdict(dict), defaultdict(Counter)
    for r in archives.collect():
        payloads[r.url][r.modified] = bytes(r.payload)
    for r in ledger_lines_of(archives.distinct()).collect():
        lines[r.url, r.modified][tuple(r[c] for c in LEDGER_COLUMNS)] += 1
    expected = set()
    for url, versions in payloads.items():
        times = sorted(versions)
        for before, after in zip(times, times[1:]):
            old, new = lines[url, before], lines[url, after]
            expected.add((url, after, before, versions[before] == versions[after],
                          (old & new).total(), (old - new).total(), (new - old).total()))
    assert {tuple(r) for r in archive_version_changes(archives).collect()} == expected and expected
