"""Flatten a record's arrays of JSON elements, such as names and telecoms, into scalar columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.functions.json_text import extract_member_text, extract_member_texts
from duecare.operators.relational import with_columns_computed_once


def is_empty(array_column: str) -> Column:
    """Return whether an array column is null or empty."""
    return F.coalesce(F.array_size(array_column), F.lit(0)) == 0


def explode_names(df: DataFrame) -> DataFrame:
    """Explode ``names`` and extract each element's ``text`` field as ``name``."""
    return _explode_json_field(df, "names", "text", "name")


def explode_telecoms(df: DataFrame) -> DataFrame:
    """Explode ``telecoms`` and extract each element's ``value`` field as ``telecom``."""
    return _explode_json_field(df, "telecoms", "value", "telecom")


def with_min_contact(df: DataFrame) -> DataFrame:
    """Add the minimum ``name`` and ``telecom`` of each record.

    Staging always breaks ties in favour of this pair, so the other pairs need not be generated.
    """
    min_contact = {
        "name": F.array_min(extract_member_texts("names", "text")),
        "telecom": F.array_min(extract_member_texts("telecoms", "value")),
    }
    return df.withColumns(min_contact)


def explode_match_keys(df: DataFrame) -> DataFrame:
    """Explode each row's identifier and distinct raw phones into ``key_kind`` and ``key_value``."""
    phones = F.col("phone_texts")
    distinct_phones = F.when(F.array_size(phones) > 1, F.array_distinct(phones))
    keys = F.concat(
        F.array("identifier"), F.coalesce(distinct_phones, phones, F.array())
    )
    kind = F.when(F.col("key_kind") == 0, "identifier").otherwise("telecom")
    return (
        df.withColumn("phone_texts", extract_member_texts("telecoms", "value"))
        .select(*df.columns, F.posexplode(keys).alias("key_kind", "key_value"))
        .filter(F.col("key_value").isNotNull())
        .withColumn("key_kind", kind)
    )


def _explode_json_field(
    df: DataFrame, array_column: str, field: str, output_column: str
) -> DataFrame:
    # Unlike a higher-order array function, explode supports whole-stage code generation.
    exploded = df.withColumn(array_column, F.explode(array_column))
    return with_columns_computed_once(
        exploded, **{output_column: extract_member_text(F.col(array_column), field)}
    ).drop(array_column)
