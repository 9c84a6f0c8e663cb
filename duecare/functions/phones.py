"""Extract and normalize phone numbers from free-text telecom values."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable telecom is one digit sequence, or two separated by a pipe, comma, semicolon or space.
_USABLE_PHONE_PATTERN = r"^\s*([0-9]+)(?:\s*[|,; ]\s*([0-9]+))?\s*\z"

# Shorter digit sequences are placeholders or fragments, not phone numbers.
MIN_DIGITS = 9
_FULLWIDTH_DIGITS = "０１２３４５６７８９"


def is_usable_phone(telecom: Column) -> Column:
    """Check whether a telecom value can be dialled. A plus sign or third number invalidates it."""
    return F.coalesce(telecom.rlike(_USABLE_PHONE_PATTERN), F.lit(False))


def split_phones(telecom: Column) -> dict[str, Column]:
    """Split a telecom value into ``mobile`` and ``mobile2``, using ``''`` for a missing number."""
    text = F.coalesce(telecom, F.lit(""))
    return {
        "mobile": F.regexp_extract(text, _USABLE_PHONE_PATTERN, 1),
        "mobile2": F.regexp_extract(text, _USABLE_PHONE_PATTERN, 2),
    }


def join_phones(mobile: Column, mobile2: Column) -> Column:
    """Concatenate both numbers in the ledger's space-separated format."""
    return F.when(mobile2 == "", mobile).otherwise(F.concat_ws(" ", mobile, mobile2))


def split_ledger_phones(mobile_no: Column) -> dict[str, Column]:
    """Split a ledger phone value on the first space. This is the inverse of :func:`join_phones`."""
    mobile = F.substring_index(mobile_no, " ", 1)
    return {"mobile": mobile, "mobile2": F.substr(mobile_no, F.length(mobile) + 2)}


def format_dial_number(mobile: Column, country_code: str) -> Column:
    """Format a number for the gateway by prepending the country code if it is missing.

    Preserves leading zeros and returns null for ``''``.
    """
    return F.when(mobile.startswith(country_code), mobile).when(
        mobile != "", F.concat(F.lit(country_code), mobile)
    )


def normalize_subscriber_number(mobile: Column, country_code: str) -> Column:
    """Strip the country code and leading zeros so that all formats of a number compare equal."""
    return F.regexp_replace(mobile, f"^(?:{re.escape(country_code)})?0*", "")


def extract_phone_numbers(telecom: Column, country_code: str) -> Column:
    """Extract every phone number from a loosely formatted telecom value, as digit strings.

    A hyphen is treated as digit grouping unless there is a complete number on both sides of it.
    """
    tail_pattern = f"(?:-?[0-9]){{{MIN_DIGITS - 1}}}"
    next_number_pattern = (
        f"[0-9]{{{MIN_DIGITS}}}|(?:0|{re.escape(country_code)}){tail_pattern}"
    )
    normalized = F.translate(telecom, _FULLWIDTH_DIGITS, "0123456789")
    delimited = F.regexp_replace(
        normalized, f"([0-9]{tail_pattern})-(?={next_number_pattern})", "$1|"
    )
    cleaned = F.regexp_replace(
        F.replace(delimited, F.lit("-")), r"\b([0-9]{1,5}) ", "$1"
    )
    return F.regexp_extract_all(cleaned, F.lit(f"[0-9]{{{MIN_DIGITS},}}"), 0)


def extract_subscriber_numbers(telecom: Column, country_code: str) -> Column:
    """Apply :func:`normalize_subscriber_number` to each result of :func:`extract_phone_numbers`."""
    numbers = extract_phone_numbers(telecom, country_code)
    return F.transform(
        numbers, lambda number: normalize_subscriber_number(number, country_code)
    )
