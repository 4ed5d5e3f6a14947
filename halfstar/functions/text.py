"""Strict parsing of text fields. Invalid values return null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, plus an optional fractional part for decimals. No exponents, NaN or Infinity.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]++)?"

_PADDING = "".join(map(chr, range(ord(" ") + 1)))


def strip_padding(field: Column) -> Column:
    """Remove spaces and control characters from both ends."""
    return F.btrim(field, F.lit(_PADDING))


def parse_integer(field: Column) -> Column:
    """Parse a field as a long if it matches `INTEGER_PATTERN` and fits in 64 bits."""
    return F.when(field.rlike(rf"\A{INTEGER_PATTERN}\z"), field.try_cast("long"))


def parse_decimal(field: Column) -> Column:
    """Parse a field as a double if it matches `DECIMAL_PATTERN`."""
    return F.when(field.rlike(rf"\A{DECIMAL_PATTERN}\z"), field.try_cast("double"))
