"""Strict text-to-number conversions as Column expressions.

Spark's casts trim spaces and accept ``inf``/``NaN``; the log format does not, so
each conversion first checks the text with an anchored pattern (``\\A``/``\\z``,
because ``$`` would also match before a trailing carriage return) and only then
casts.  Everything stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign followed by decimal digits.
INTEGER_TEXT = r"\A-?[0-9]+\z"
# An optional sign, decimal digits and an optional fraction.
FLAG_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
# An optional sign, digits with an optional fraction (or a bare fraction) and an
# optional exponent, surrounded by optional white space; group 1 is the number.
DECIMAL_TEXT = r"\A\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*\z"
# An optional '+' or '-' followed by decimal digits.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def strict_integer(text: Column, type_name: str = "int") -> Column:
    """Digits with an optional minus sign that fit ``type_name``; anything else is NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def strict_flag(text: Column) -> Column:
    """A signed decimal without exponent as DOUBLE; anything else is NULL."""
    return F.when(text.rlike(FLAG_TEXT), text.try_cast("double"))


def decimal_number(text: Column) -> Column:
    """A decimal number (sign, fraction, exponent, surrounding spaces) as DOUBLE, else NULL.

    ``NaN``, ``Infinity``, hexadecimal and type-suffixed forms are rejected.
    """
    return F.when(
        text.rlike(DECIMAL_TEXT), F.regexp_extract(text, DECIMAL_TEXT, 1).try_cast("double")
    )


def signed_int32(text: Column) -> Column:
    """An optionally signed digit string that fits a 32-bit integer, as BIGINT, else NULL."""
    return F.when(text.rlike(SIGNED_DIGITS), text.try_cast("int").cast("bigint"))


def wrap_int32(value: Column) -> Column:
    """Reduce a BIGINT to the signed 32-bit value two's-complement arithmetic gives."""
    return F.pmod(value + F.lit(2**31), F.lit(2**32)) - F.lit(2**31)
