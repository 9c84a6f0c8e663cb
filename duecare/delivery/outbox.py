"""Build the outbox and send requests for a cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecare.functions.messages import build_request_payload
from duecare.functions.phones import format_dial_number, split_phones
from duecare.functions.text import clean_city, fingerprint, server_name
from duecare.operators.cohort import COHORT_COLUMNS, COHORT_SCHEMA
from duecare.settings import RunSettings

OUTBOX_SCHEMA = f"""
    {COHORT_SCHEMA}, message_key string, server_name string, mobile string, mobile2 string,
    contactable boolean
"""


def build_outbox(cohort: DataFrame, settings: RunSettings) -> DataFrame:
    """Deduplicate the cohort, split its phone numbers, and normalise server and city names.

    Accepts any DataFrame with the cohort columns. ``message_key`` is a hash of the row, template
    and run date, so keys are deterministic across reruns.
    """
    run_columns = F.lit(settings.template_id).alias("template"), F.lit(
        settings.today
    ).alias("day")
    derived_columns = {
        "message_key": fingerprint(*run_columns, *COHORT_COLUMNS),
        "server_name": server_name(F.col("source"), settings.source_domain),
        "city": clean_city(F.col("city")),
        **split_phones(F.col("telecom")),
    }
    outbox = cohort.select(*COHORT_COLUMNS).distinct().withColumns(derived_columns)
    return outbox.withColumn("contactable", F.col("mobile") != "")


def build_send_requests(outbox: DataFrame, settings: RunSettings) -> DataFrame:
    """Build one request per usable number: ``attempt`` 1 for the primary and 2 for the fallback."""
    exploded_phones = F.posexplode(F.array("mobile", "mobile2")).alias(
        "place", "number"
    )
    phones_df = outbox.select("*", exploded_phones)
    to_number = format_dial_number(F.col("number"), settings.country_code)
    name = F.col("name")
    visit_date = F.col("next_visit_date")
    payload = build_request_payload(
        to_number, name, visit_date, settings.template_id, settings.channel_id
    )
    return phones_df.filter(F.col("number") != "").select(
        "message_key",
        "identifier",
        (F.col("place") + 1).alias("attempt"),
        to_number.alias("to_number"),
        payload.alias("payload"),
    )
