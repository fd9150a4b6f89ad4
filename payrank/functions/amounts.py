"""Parsing of amounts, counts and fraud flags as landed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrank.functions.text import strip_ws

# An optionally signed decimal number with optional fraction and exponent:
# '1.2e3', '+77.10', '00012.50', '-35.00'.  Thousands separators, currency text,
# 'n/a', 'inf' and 'nan' do not parse.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optionally signed whole number: '1', '+2', '-3'; '1.5' does not parse.
WHOLE_PATTERN = r"^[+-]?[0-9]+$"

FRAUD_CLASS = "fraud_amount"
NORMAL_CLASS = "normal_amount"


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_decimal(col: Column | str) -> Column:
    """The number as a double, or NULL when the text (without surrounding white
    space) is not a plain decimal number."""
    t = strip_ws(_col(col))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_whole(col: Column | str) -> Column:
    """The number as a bigint, or NULL unless the stripped text is a whole number."""
    t = strip_ws(_col(col))
    return F.when(t.rlike(WHOLE_PATTERN), t.try_cast("bigint"))


def is_fraud(col: Column | str) -> Column:
    """True only for the exact text '1'; '1.0', ' 1', 'true' and NULL are normal."""
    return F.coalesce(_col(col) == F.lit("1"), F.lit(False))


def fraud_class(col: Column | str) -> Column:
    """'fraud_amount' for fraud rows, else 'normal_amount'."""
    return F.when(is_fraud(col), F.lit(FRAUD_CLASS)).otherwise(F.lit(NORMAL_CLASS))
