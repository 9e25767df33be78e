"""Column functions: amounts, dates, registrations and tax ids."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimsight.functions import (
    locale_amount,
    plain_amount,
    quarter_label,
    registration_number,
    statement_date,
)


def _one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("1.234,56", Decimal("1234.56")),
    ("-5,00", Decimal("-5.00")),
    ("1234.56", Decimal("123456.00")),
    ("0,004", Decimal("0.00")),
    ("0,005", Decimal("0.01")),
    ("1.000.104,43", Decimal("1000104.43")),
    ("abc", None), ("1,2,3", None), ("R$ 1,00", None), ("", None), ("N/D", None), (None, None),
])
def test_locale_amount(spark, text, expected):
    assert _one(spark, locale_amount, text) == expected


@pytest.mark.parametrize("text,expected", [
    ("15130.84", Decimal("15130.84")), ("1.5e3", Decimal("1500.00")), ("-2", Decimal("-2.00")),
    ("0.005", Decimal("0.01")), ("junk", None), (None, None),
])
def test_plain_amount(spark, text, expected):
    assert _one(spark, plain_amount, text) == expected


@pytest.mark.parametrize("text,label", [
    ("2025-03-31", "1T"), ("2025-04-01", "2T"), ("01/04/2025", "2T"), ("31/12/2024", "4T"),
    ("2025-02-30", None), ("junk", None), ("", None), ("2025-2-03", None), (None, None),
])
def test_statement_date_and_quarter(spark, text, label):
    assert _one(spark, lambda c: quarter_label(statement_date(c)), text) == label


@pytest.mark.parametrize("text,expected", [
    ("100001", 100001), (" 00419991 ", 419991), ("\t123", 123), ("12a", None), ("-5", None), ("", None),
])
def test_registration_number(spark, text, expected):
    assert _one(spark, registration_number, text) == expected


# Tax-id cases: (input, normalised, valid).
TAX_IDS = [
    ("11222333000181", "11222333000181", True),
    ("11.222.333/0001-81", "11222333000181", True),
    ("123456000149", "00123456000149", True),
    ("123456000149.0", "00123456000149", True),
    ("1.1222333000181e13", "11222333000181", True),
    ("11222333000180", "11222333000180", False),
    ("11222333000171", "11222333000171", False),
    ("11111111111111", "11111111111111", False),
    ("112223330001819", "112223330001819", False),
    ("0", "00000000000000", False),
    ("abc", "00000000000abc", False),
    ("123456000149.99999", "00123456000149", True),
    ("000123456000149.0", "00123456000149", True),
    ("-5", "000000000000-5", False),
]


def _reference_valid(digits: str) -> bool:
    """Check digits computed independently, straight from the published rule."""
    if len(digits) != 14 or not digits.isdigit() or digits == "0" * 14:
        return False

    def dv(part: str) -> int:
        weights = list(range(len(part) - 7, 1, -1)) + list(range(9, 1, -1))
        r = sum(int(d) * w for d, w in zip(part, weights)) % 11
        return 0 if r < 2 else 11 - r

    return dv(digits[:12]) == int(digits[12]) and dv(digits[:13]) == int(digits[13])
