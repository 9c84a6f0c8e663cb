"""Parse numbers that clinics entered as free text.

Valid input is digits with an optional minus sign and fractional part; anything else parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"^-?[0-9]+(?:\.[0-9]+)?\z"
_WHOLE_NUMBER_PATTERN = r"^-?[0-9]+(?:\.0+)?\z"
_INTEGER_PATTERN = r"^-?[0-9]{1,18}\z"


def is_decimal(text: Column) -> Column:
    """Check whether the string is a plain decimal number."""
    return text.rlike(_DECIMAL_PATTERN)


def is_whole(text: Column) -> Column:
    """Check whether the string is a whole number in plain decimal notation, such as 30 or 30.0."""
    return text.rlike(_WHOLE_NUMBER_PATTERN)


def parse_amount(text: Column) -> Column:
    """Parse a decimal string as a double, without rounding."""
    return F.when(is_decimal(text), text.try_cast("double"))


def parse_rounded(text: Column) -> Column:
    """Parse a decimal string to the nearest integer, rounding half away from zero."""
    return F.when(is_decimal(text), text.try_cast("decimal(38,0)").try_cast("long"))


def parse_whole(text: Column) -> Column:
    """Parse a whole number, such as 30 or 30.0, as a long."""
    return F.when(is_whole(text), F.substring_index(text, ".", 1).try_cast("long"))


def parse_integer(text: Column) -> Column:
    """Parse an integer of at most 18 digits, with no decimal point, as a long."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))
