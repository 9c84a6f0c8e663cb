"""Readers and parsers for raw responses from the gateway's broadcast log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duecare.functions.dates import extract_date_prefix
from duecare.functions.json_text import may_contain_any, parse_struct
from duecare.functions.messages import NAME_PARAMETER, VISIT_PARAMETER

_HTTP_OK = 200

_ENTRY_SCHEMA = """
    id string, send_at string, message_template struct<id string>, contact_extra map<string, string>
"""


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read successful responses, saved one per file, into the ``gateway_log`` schema."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("response_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(_HTTP_OK).alias("http_status"),
        F.col("value").alias("body"),
    )


def parse_log_entries(responses: DataFrame) -> DataFrame:
    """Return one row per logged message, with free-form parameters in the ``contact_extra`` map.

    Failed and malformed responses are dropped. Duplicates from overlapping responses are kept.
    ``send_day`` is the date as logged by the gateway, without time zone conversion.
    """
    body = F.col("body")
    parsed_body = F.col("declared")
    # The declared schema would parse a nested parameter as if it were a plain string.
    matches_schema = parsed_body.isNotNull() & ~F.exists(
        parsed_body["data"], _may_have_nested_json
    ).eqNullSafe(True)
    entries = F.when(matches_schema, parsed_body["data"]).otherwise(
        _parse_entries_individually(body)
    )
    exploded_df = (
        responses.filter(F.col("http_status") == _HTTP_OK)
        .withColumn(
            "declared",
            parse_struct(body, f"data array<struct<{_ENTRY_SCHEMA}>>", whole=True),
        )
        .select("response_id", F.posexplode(entries).alias("place", "entry"))
        .withColumn(
            "contact_extra", _deduplicate_map_keys(F.col("entry.contact_extra"))
        )
    )
    return exploded_df.select(
        "response_id",
        (F.col("place") + 1).alias("position"),
        F.col("entry.id").alias("broadcast_id"),
        "entry.send_at",
        extract_date_prefix(F.col("entry.send_at")).alias("send_day"),
        F.col("entry.message_template.id").alias("template_id"),
        F.col("contact_extra")[NAME_PARAMETER].alias("customer_name"),
        F.col("contact_extra")[VISIT_PARAMETER].alias("next_visit_date"),
        "contact_extra",
    )


def parse_entries_for_day(
    responses: DataFrame, day: date, template_id: str
) -> DataFrame:
    """Parse the entries for one day and template, skipping responses that cannot contain any."""
    iso_date = day.isoformat()
    entries = parse_log_entries(
        responses.filter(may_contain_any(F.col("body"), [iso_date]))
    )
    return entries.filter(
        (F.col("send_day") == iso_date) & (F.col("template_id") == template_id)
    )


def explode_entry_parameters(entries: DataFrame) -> DataFrame:
    """Return one row per entry and parameter; an entry without any gets a null name and value."""
    parameter = F.explode_outer("contact_extra").alias("param_name", "param_value")
    return entries.select("response_id", "position", parameter)


def _may_have_nested_json(entry: Column) -> Column:
    values = F.map_values(entry["contact_extra"])
    return F.exists(values, lambda value: value.startswith("{") | value.startswith("["))


def _parse_entries_individually(body: Column) -> Column:
    """Parse each entry separately, a slower fallback that isolates malformed entries."""

    def parse_entries(schema: str) -> Column:
        raw_entries = parse_struct(body, "data array<string>", whole=True)["data"]
        return F.transform(
            raw_entries, lambda raw_entry: parse_struct(raw_entry, schema)
        )

    def nullify_nested_values(entry: Column, variant_entry: Column) -> Column:
        variants = _deduplicate_map_keys(variant_entry["contact_extra"])

        def keep_if_scalar(key: Column, value: Column) -> Column:
            return F.when(
                ~F.schema_of_variant(variants[key]).rlike("^(OBJECT|ARRAY)"), value
            )

        scalar_params = F.transform_values(entry["contact_extra"], keep_if_scalar)
        other_fields = (
            entry[name].alias(name) for name in ("id", "send_at", "message_template")
        )
        return F.struct(*other_fields, scalar_params.alias("contact_extra"))

    variant_entries = parse_entries("contact_extra map<string, variant>")
    return F.zip_with(
        parse_entries(_ENTRY_SCHEMA), variant_entries, nullify_nested_values
    )


def _deduplicate_map_keys(map_column: Column) -> Column:
    """Keep the last value for each map key, since Spark's JSON parser retains duplicate keys."""
    keys = F.map_keys(map_column)

    def is_last_occurrence(map_entry: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), map_entry["key"]
        )

    deduplicated = F.map_from_entries(
        F.filter(F.map_entries(map_column), is_last_occurrence)
    )
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), deduplicated
    ).otherwise(map_column)
