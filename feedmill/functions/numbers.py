"""Lenient readers for numbers that arrive as text.

ANSI mode makes a plain ``cast`` throw on ``"many"``; these helpers decide
first whether the text is a number in the accepted form and only then
convert it, so bad input becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional decimal point, or a point followed by digits.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"

# A JSON integer as it prints: optional minus sign and decimal digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"

# One or more ASCII digits and nothing else.
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_or_null(text: Column | str) -> Column:
    """Double value of ``text`` trimmed of spaces, or null when it is not a decimal number."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def integer_or_null(text: Column | str) -> Column:
    """64-bit value of an integer written in decimal, or null (also on overflow)."""
    col = _col(text)
    return F.when(col.rlike(INTEGER_PATTERN), col.try_cast("bigint"))


def digits_or_null(text: Column | str) -> Column:
    """64-bit value of an unsigned run of ASCII digits (leading zeros allowed), or null."""
    col = _col(text)
    return F.when(col.rlike(DIGITS_PATTERN), col.try_cast("bigint"))
