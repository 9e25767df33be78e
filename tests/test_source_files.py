"""Files whose columns differ, lines that cannot be read, and loading the warehouse from files."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from claimsight.operators.numbering import number_all_and_some
from claimsight.plans.warehouse import bulk_load, create_warehouse
from claimsight.plans.warehouse_files import load_warehouse_files
from claimsight.session import fresh_dir
from claimsight.sources.delimited import scan_delimited, scan_inferred


def write_files(spark, name, files, encoding="utf-8"):
    folder = fresh_dir(spark, name)
    for file, text in files.items():
        data = text.encode(encoding)
        with open(os.path.join(folder, file), "wb") as f:
            f.write(gzip.compress(data) if file.endswith(".gz") else data)
    return folder


@pytest.fixture(scope="module")
def mixed_files(spark):
    """Made-up files: reordered, missing, repeated and added columns, a header over two lines, an empty file."""
    return write_files(spark, "t_mixed", {
        "1.csv": 'A;B;"two\nlines"\n1;x;é\n2;"y;""z""\nnext";\n',
        "2.csv": 'B;A\nx2;3\n" padded ";""\n',
        "3.csv.gz": "A;extra;A\r\n4;e;never\r\n",
        "4.csv": "",
    }, "latin-1")


def test_values_stay_under_their_own_header(spark, mixed_files):
    rows = {tuple(r) for r in scan_delimited(spark, mixed_files).select("A", "B", "two\nlines", "extra").collect()}
    assert rows == {("1", "x", "é", None), ("2", 'y;"z"\nnext', None, None), ("3", "x2", None, None),
                    ("", " padded ", None, None), ("4", None, None, "e")}
    typed = scan_delimited(spark, mixed_files, "B string, A int, nowhere date").filter("A is not null")
    assert {tuple(r) for r in typed.collect()} == {
        ("x", 1, None), ('y;"z"\nnext', 2, None), ("x2", 3, None), (None, 4, None)}


def test_types_are_inferred_over_all_files(spark):
    folder = write_files(spark, "t_inferred", {"1.csv": "a;b;c;id\n1;1;;007\n", "2.csv": "id;c;b;a\n008;x;1.5;\n"})
    found = scan_inferred(spark, folder, {"id": "string"})
    assert dict(found.dtypes) == {"a": "bigint", "b": "double", "c": "string", "id": "string"}
    assert {tuple(r) for r in found.collect()} == {(1, 1.0, None, "007"), (None, 1.5, "x", "008")}


def test_no_files_but_empty_ones(spark):
    folder = write_files(spark, "t_empty", {"1.csv": ""})
    assert scan_delimited(spark, folder, "a int").collect() == []


def test_unreadable_lines_get_a_reason(spark):
    db = create_warehouse(spark, fresh_dir(spark, "t_bad_lines"))
    # Made-up summary rows: one good, one with a field too many, one with text for a number.
    folder = write_files(spark, "t_bad_lines_files", {
        "1.csv": "UF;NAME;SUM\nSP;A;1.5\nSP;B;2;3\nSP;C;many\n"})
    checked = bulk_load(spark, folder, f"{db}.despesas_agregadas", {"uf": "UF", "razao_social": "NAME", "total_despesas": "SUM"})
    assert {(r.line or r.razao_social, r.reason) for r in checked.collect()} == {
        ("A", None), ("SP;B;2;3", "bad_line"), ("C", "bad_value")}
    assert [r.razao_social for r in spark.table(f"{db}.despesas_agregadas").collect()] == ["A"]


def test_every_line_of_the_warehouse_files_has_an_outcome(spark):
    # Made-up lines, some of them broken on purpose.
    registry = write_files(spark, "t_reg", {"r.csv": (
        "CNPJ;REGISTRO_OPERADORA;Razao_Social;Modalidade;UF\n11222333000181;2;Alfa;M;SP\n;1;No id;M;SP\nbroken\n")})
    expenses = write_files(spark, "t_exp", {
        "a.csv": "extract;row_no;CNPJ;ANO;TRIMESTRE;ValorDespesas\na;1;11222333000181;2025.0;1.0T;1.5e2\na;0;;2025;2T;0.005\n",
        "b.csv": "ValorDespesas;extract;row_no;CNPJ;ANO;TRIMESTRE\nnan;b;0;;2025;1T\n1;b;1;99;2025;1T\n1;b;2;;2025.5;1\n"
                 "1;b;3;123456789012345;;\n"})
    summary = write_files(spark, "t_sum", {"s.csv": (
        "rank;RazaoSocial;UF;Total_Despesas;Media_Despesas;Desvio_Padrao\n1;Alfa;SP;10.00;2.555;0\n2;Alfa;SP;9;1;0\n")})
    rows = load_warehouse_files(spark, registry, expenses, summary, fresh_dir(spark, "t_files")).collect()
    found = {(r.target, r.seq): (r.reason, r.id, r.ano, r.trimestre, r.valor_despesa and float(r.valor_despesa)) for r in rows}
    nothing = (None,) * 4
    assert len(rows) == len(found) and found == {
        ("operadoras_cadastrais", 1): ("null_key", *nothing), ("operadoras_cadastrais", 2): (None, *nothing),
        ("operadoras_cadastrais", 3): ("bad_line", *nothing),
        ("despesas_consolidadas", 1): (None, 1, 2025, 2, 0.01), ("despesas_consolidadas", 2): (None, 2, 2025, 1, 150.0),
        ("despesas_consolidadas", 3): ("bad_value", *nothing), ("despesas_consolidadas", 4): ("unknown_cnpj", *nothing),
        ("despesas_consolidadas", 5): ("bad_value", *nothing), ("despesas_consolidadas", 6): ("too_long", *nothing),
        ("despesas_agregadas", 1): (None, *nothing), ("despesas_agregadas", 2): ("duplicate_key", *nothing)}


def test_all_and_some_rows_are_numbered_in_one_order(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v")).repartition(5).withColumn("third", F.col("v") % 3 == 0)
    found = number_all_and_some(rows, ["v"], "n", "third", "m", some_start=10).collect()
    assert {(r.v, r.n, r.m) for r in found} == {(v, v + 1, v // 3 + 10 if v % 3 == 0 else None) for v in range(1000)}
