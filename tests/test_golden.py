"""The worked end-to-end case: 16 ledger lines and 7 registry rows through the whole chain."""

from decimal import Decimal

import pytest

from claimsight.plans.expenses import (
    consolidate_expenses,
    enrich,
    expense_report,
    validate_expenses,
)

# Invented registry and ledger rows for the test.
REGISTRY = [
    ("100001", "11222333000181", "ALFA SAÚDE", "Medicina de Grupo", "SP", "2001-03-15"),
    ("100002", "00123456000149", "BETA ANTIGA", "Cooperativa Médica", "RS", "1999-07-01"),
    ("100003", "00123456000149", "BETA NOVA", "Cooperativa Médica", "RS", "2015-02-10"),
    ("100004", "11222333000180", "GAMA", "Autogestão", "RJ", "2005-05-05"),
    ("100005", "11444777000161", "DELTA", "Filantropia", None, "2010-10-10"),
    ("100006", "12345678000195", "ÉPSILON", "Odontologia de Grupo", "MG", "2020-01-20"),
    ("100007", "98765432000198", None, "Autogestão", "BA", "2021-06-30"),
]
LEDGER = [
    ("2025-01-01", "100001", "411", "Eventos", "1.000,00"),
    ("2025-01-01", "100001", "4111", "Eventos conhecidos", "1.000,00"),
    ("2025-01-01", "100001", "311", "Receita", "9.999,99"),
    ("2025-01-01", "100001", "1411", "Ativo", "5,00"),
    ("2025-01-01", "100002", "411", "Eventos", "200,00"),
    ("2025-01-01", "100004", "411", "Eventos", "50,00"),
    ("2025-01-01", "999998", "411", "Eventos", "70,00"),
    ("2025-01-01", "999999", "411", "Eventos", "70,00"),
    ("2025-04-01", "100001", "411", "Eventos", "3.000,50"),
    ("2025-04-01", "100001", "4112", "Estorno", "-10,00"),
    ("2025-04-01", "100003", "411", "Eventos", "400,00"),
    ("2025-04-01", "100005", "411", "Eventos", "80,00"),
    ("2025-07-01", "100002", "411", "Eventos", "0,00"),
    ("2025-07-01", "100006", "411", "Eventos", "123,45"),
    ("2025-07-01", "100006", "4113", "Outros", "abc"),
    ("2025-07-01", "100007", "411", "Eventos", "60,00"),
]

CONSOLIDATED = {
    ("11222333000181", "ALFA SAÚDE", 2025, "1T", Decimal("1000.00")),
    ("00123456000149", "BETA NOVA", 2025, "1T", Decimal("200.00")),
    ("11222333000180", "GAMA", 2025, "1T", Decimal("50.00")),
    (None, None, 2025, "1T", Decimal("70.00")),
    ("11222333000181", "ALFA SAÚDE", 2025, "2T", Decimal("3000.50")),
    ("00123456000149", "BETA NOVA", 2025, "2T", Decimal("400.00")),
    ("11444777000161", "DELTA", 2025, "2T", Decimal("80.00")),
    ("12345678000195", "ÉPSILON", 2025, "3T", Decimal("123.45")),
    ("98765432000198", None, 2025, "3T", Decimal("60.00")),
}


@pytest.fixture(scope="module")
def tables(spark):
    insurers = spark.createDataFrame(
        REGISTRY, "REGISTRO_OPERADORA string, CNPJ string, Razao_Social string, Modalidade string, UF string, "
                  "Data_Registro_ANS string")
    rows = [("1T2025.zip", "2025-05-01 00:00:00", "1T2025.csv", i + 1, *r[:4], "0,00", r[4])
            for i, r in enumerate(LEDGER)]
    ledger = spark.createDataFrame(rows, "archive string, archive_modified string, member string, line_no bigint, "
                                         "DATA string, REG_ANS string, CD_CONTA_CONTABIL string, DESCRICAO string, "
                                         "VL_SALDO_INICIAL string, VL_SALDO_FINAL string").withColumn(
        "archive_modified", __import__("pyspark.sql.functions", fromlist=["F"]).to_timestamp("archive_modified"))
    return ledger, insurers


def test_consolidated(tables):
    ledger, insurers = tables
    got = {tuple(r) for r in consolidate_expenses(ledger, insurers).collect()}
    assert got == CONSOLIDATED


def test_validation_enrichment_and_report(tables):
    ledger, insurers = tables
    validated = validate_expenses(consolidate_expenses(ledger, insurers))
    assert validated.count() == 6
    assert enrich(validated, insurers).count() == 8
    report = {tuple(r) for r in expense_report(validated, insurers).collect()}
    assert report == {
        ("SP", "ALFA SAÚDE", Decimal("4000.50"), 2000.25, 1414.5671, 1),
        ("RS", "BETA NOVA", Decimal("1200.00"), 300.0, 115.4701, 2),
        ("MG", "ÉPSILON", Decimal("123.45"), 123.45, 0.0, 3),
    }
