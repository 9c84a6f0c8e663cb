"""Normalize server URLs, place names and missing values."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from duecare.codes import MISSING_TEXT


def server_name(source: Column, domain: str) -> Column:
    """Extract the subdomain of an HTTPS URL directly under ``domain``; other sources pass through."""
    pattern = rf"^https://([^.]+)\.{re.escape(domain)}(?:[/:?#]|\z)"
    return F.when(
        source.rlike(pattern), F.regexp_extract(source, pattern, 1)
    ).otherwise(source)


def clean_city(city: Column) -> Column:
    """Replace underscores with spaces and capitalize: ``NORTH_HILL`` becomes ``North hill``."""
    spaced = F.translate(city, "_", " ")
    return F.concat(
        F.upper(F.substring(spaced, 1, 1)), F.lower(F.substr(spaced, F.lit(2)))
    )


def nullify_placeholders(text: Column, *placeholders: str) -> Column:
    """Replace placeholder values with null."""
    return F.when(~text.isin(list(placeholders)), text)


def format_delimited_line(columns: Iterable[str]) -> Column:
    """Format the columns as a human-readable, pipe-delimited line without quoting or escaping."""
    values = (
        F.coalesce(F.col(name).cast("string"), F.lit(MISSING_TEXT)) for name in columns
    )
    return F.concat_ws("|", *values)


def fingerprint(*columns: Column | str) -> Column:
    """Compute a null-safe SHA-256 digest that matches if and only if the column values match."""
    return F.sha2(F.to_json(F.struct(*columns)), 256)
