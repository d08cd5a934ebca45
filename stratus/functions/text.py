"""Column expressions that parse and normalize free text.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Leading or trailing white space of any kind: ASCII and Unicode spaces,
# tabs, line breaks and the information separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\p{Z}\x{1C}-\x{1F}]+|[\s\p{Z}\x{1C}-\x{1F}]+$"

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def blank_if_null(c: Column) -> Column:
    """Absent text counts as the empty string."""
    return F.coalesce(c, F.lit(""))


def strip(c: Column) -> Column:
    """Remove surrounding white space of any kind, keeping inner spaces."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def digits_to_long(c: Column) -> Column:
    """The integer spelled by the ASCII digits of ``c``, in order.

    ``10,000+`` gives 10000 and ``3.0M`` gives 30.  Text without a digit,
    and numbers beyond the 64-bit range, give null.
    """
    digits = F.regexp_replace(blank_if_null(c), "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("bigint"))


def decimal_or_null(c: Column) -> Column:
    """``c`` stripped and read as a finite decimal number, else null."""
    text = strip(c)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_price(c: Column) -> Column:
    """Price text without its ``$`` signs as a number; 0.0 when unparsable."""
    return F.coalesce(decimal_or_null(F.replace(blank_if_null(c), F.lit("$"), F.lit(""))), F.lit(0.0))


def parse_rating(c: Column, low: float = 1.0, high: float = 5.0) -> Column:
    """Rating text as a number, kept only within ``[low, high]``."""
    r = decimal_or_null(blank_if_null(c))
    return F.when(r.between(low, high), r)
