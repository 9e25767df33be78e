"""Column expressions: amounts, dates, registrations, tax ids and links.

Each function maps ``Column -> Column`` with built-in Spark expressions, so it
stays inside whole-stage code generation and never calls Python per row.
"""

from claimsight.functions.amounts import locale_amount, plain_amount
from claimsight.functions.dates import archive_period, quarter_label, statement_date
from claimsight.functions.registration import registration_number

__all__ = [
    "locale_amount",
    "plain_amount",
    "statement_date",
    "quarter_label",
    "archive_period",
    "registration_number",
]
