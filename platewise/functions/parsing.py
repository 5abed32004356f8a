"""Column expressions that read the raw text of delimited exports.

Every raw column arrives as text. These helpers turn that text into typed
values with plain Spark SQL expressions (regular expressions, ``try_cast``),
so they stay inside whole-stage code generation and never raise on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed decimal with optional fraction and optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Optionally signed decimal with optional fraction, no exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when the text is null or exactly empty; a single space is a value."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def is_blank(c: str | Column) -> Column:
    """True when the text is null, empty or only white space."""
    c = _col(c)
    return c.isNull() | (F.regexp_replace(c, r"^\s+|\s+$", "") == F.lit(""))


def is_empty_or_space(c: str | Column) -> Column:
    """True for non-null text that is empty or only white space."""
    c = _col(c)
    return c.isNotNull() & (F.regexp_replace(c, r"^\s+|\s+$", "") == F.lit(""))


def read_number(c: str | Column) -> Column:
    """Text trimmed of spaces that is a plain decimal (exponent allowed) as double.

    ``NaN``, ``Infinity``, ``n/a``, comma decimals and missing text give null.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def read_decimal(c: str | Column) -> Column:
    """Trimmed text that is a signed decimal without exponent, as double."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def truncated_int(c: str | Column, strip: str | None = None) -> Column:
    """Integer part (toward zero) of a decimal without exponent, as a 32-bit int.

    ``strip`` removes every occurrence of the given character first, so a
    stray separator such as ``180;0`` reads as 1800. Text that is not such a
    decimal, or whose integer part does not fit in 32 bits, gives null.
    """
    t = _col(c)
    if strip:
        t = F.regexp_replace(t, strip, "")
    t = F.trim(t)
    head = F.regexp_extract(t, r"^[+-]?[0-9]*", 0)
    digits = F.regexp_replace(head, r"^[+-]", "")
    sign = F.when(head.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    as_dec = whole.try_cast("decimal(38,0)")
    fits = as_dec.between(INT_MIN, INT_MAX)
    return F.when(t.rlike(DECIMAL_PATTERN) & fits, as_dec.cast("int"))
