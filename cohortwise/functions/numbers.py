"""Strict and browser-style number parsing. Invalid input returns null.

Spark's casts are too permissive (they accept ``88d``, ``Infinity`` and control characters), so
input is validated against a regex first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.functions.gaps import finite_or_null

# Numeric literal patterns and the whitespace allowed around them.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
WHITESPACE = " \t\r\n"

# At or above this magnitude, a double lacks the precision to represent tenths.
_MAX_ROUNDING_MAGNITUDE = 1e14


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def parse_integer(text: Column) -> Column:
    """Parse the entire string as a 32-bit integer."""
    return F.when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Parse the entire string as a finite decimal with an optional sign and exponent."""
    return F.when(
        text.rlike(rf"\A{DECIMAL_PATTERN}\z"), finite_or_null(text.try_cast("double"))
    )


def parse_strict_number(text: Column, type_name: str) -> Column:
    """Parse the entire string as an ``int`` or a ``double``."""
    return parse_integer(text) if type_name == "int" else parse_decimal(text)


def parse_leading_number(text: Column, type_name: str) -> Column:
    """Parse the longest numeric prefix as an ``int`` or a ``double``: ``12abc`` returns 12."""
    pattern = INTEGER_PATTERN if type_name == "int" else DECIMAL_PATTERN
    return finite_or_null(
        F.regexp_extract(text, rf"\A[{WHITESPACE}]*+({pattern})", 1).try_cast(type_name)
    )


def round_to_tenth(value: Column) -> Column:
    """Round the exact binary value to one decimal place, ties away from zero: 1.45 returns 1.4.

    ``round`` uses the decimal string representation and would return 1.5. Multiplying by 10 is
    inexact, so the midpoint comparison uses multiplication by 8 and by 2, which are both exact.
    """
    magnitude = F.abs(value)
    tenths = F.floor(magnitude * 10)
    round_up = (magnitude * 8 - (tenths + 0.5)) + magnitude * 2 >= 0
    rounded = F.signum(value) * (tenths + round_up.cast("int")) / 10
    return F.when(magnitude < _MAX_ROUNDING_MAGNITUDE, rounded).otherwise(value)


def format_tenths(value: Column) -> Column:
    """Format a value rounded to tenths with one decimal place, or as ``NaN`` if it is missing."""
    fixed_point = value.try_cast("decimal(22,1)").cast("string")
    return F.coalesce(fixed_point, value.cast("string"), F.lit("NaN"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))
