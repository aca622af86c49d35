"""Numeric column helpers: lenient parsing and the rounding rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number after trimming spaces: optional sign, then digits with an optional
# fraction, or a point followed by digits. Symbols such as '*', 'X', '?' or '∞' do not match.
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"


def parse_plain_number(col: Column) -> Column:
    """Printed stat text to double; null unless the trimmed text is a plain number."""
    trimmed = F.trim(col)
    return F.when(trimmed.rlike(PLAIN_NUMBER_PATTERN), trimmed.try_cast("double"))


def whole_number(col: Column) -> Column:
    """Double to bigint when it holds a whole number; a fractional value gives null."""
    return F.when(col == F.floor(col), col.try_cast("bigint"))


def round_half_away(col: Column, digits: int) -> Column:
    """Round a double to `digits` decimals, halves away from zero, on the double x * 10^digits.

    Scaling first matters: 0.145 * 100 is 14.499999999999998 as a double, so the result is 0.14.
    """
    scale = float(10**digits)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)


def round_half_even_int(col: Column) -> Column:
    """Round a double to the nearest integer, halves to even (2.5 -> 2, 3.5 -> 4)."""
    return F.rint(col).cast("int")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when the denominator is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
