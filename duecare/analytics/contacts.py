"""Contact directory and data quality reports for patient names and phone numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecare.codes import PLACEHOLDER_VALUES
from duecare.functions import phones
from duecare.functions.json_text import extract_member_text
from duecare.operators.contacts import is_empty, explode_names, explode_telecoms
from duecare.operators.relational import with_columns_computed_once, get_top_row_per_key
from duecare.settings import DEFAULT_COUNTRY_CODE


def build_contact_directory(
    observations: DataFrame, country_code: str = DEFAULT_COUNTRY_CODE
) -> DataFrame:
    """Return one row per identifier, name and telecom value, with the parsed numbers to dial."""
    contacts = (
        explode_telecoms(explode_names(observations))
        .groupBy("identifier", "name", "telecom")
        .agg(
            F.count_distinct("observation_id").alias("observation_count"),
            F.max("last_updated").alias("last_seen"),
        )
    )
    return contacts.withColumns(phones.split_phones(F.col("telecom"))).select(
        "identifier",
        "name",
        "telecom",
        "mobile",
        "mobile2",
        phones.format_dial_number(F.col("mobile"), country_code).alias("to_number"),
        phones.join_phones(F.col("mobile"), F.col("mobile2")).alias("mobile_no"),
        "observation_count",
        "last_seen",
    )


def find_shared_numbers(
    observations: DataFrame, country_code: str = DEFAULT_COUNTRY_CODE
) -> DataFrame:
    """Find numbers in :func:`build_contact_directory` that identifiers share after normalization.

    A record's telecoms repeat on every observation, so they are deduplicated before parsing.
    """
    telecoms = explode_telecoms(
        observations.filter(F.col("identifier").isNotNull() & ~is_empty("names"))
        .groupBy("identifier", "telecoms")
        .agg(F.max("last_updated").alias("last_seen"))
    )
    subscriber_numbers = [
        phones.normalize_subscriber_number(number, country_code)
        for number in phones.split_phones(F.col("telecom")).values()
    ]
    return (
        telecoms.withColumn("subscriber", F.explode(F.array(*subscriber_numbers)))
        .filter(F.col("subscriber") != "")
        .groupBy("subscriber")
        .agg(
            F.count_distinct("identifier").alias("identifiers"),
            F.count_distinct("telecom").alias("spellings"),
            F.min("identifier").alias("first_identifier"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter(F.col("identifiers") > 1)
    )


def summarize_contact_quality(observations: DataFrame) -> DataFrame:
    """Count missing and usable contact details per server, using each patient's latest record."""
    missing_flags = {
        "no_identifier": F.coalesce("identifier", F.lit("")) == "",
        "no_name": is_empty("names"),
    }
    latest_records = _get_latest_records(observations.withColumns(missing_flags))
    has_usable_phone = F.exists(
        "telecoms",
        lambda telecom: phones.is_usable_phone(extract_member_text(telecom, "value")),
    )
    flagged = with_columns_computed_once(
        latest_records, no_telecom=is_empty("telecoms"), usable=has_usable_phone
    )
    flag_cols = ("no_identifier", "no_name", "no_telecom", "usable")
    counts = flagged.groupBy("source").agg(
        F.count("*").alias("patients"),
        *(F.count_if(flag).alias(flag) for flag in flag_cols),
    )
    return counts.withColumns(
        {
            "unusable": F.col("patients") - F.col("no_telecom") - F.col("usable"),
            "usable_rate": F.col("usable") / F.col("patients"),
        }
    )


def find_recoverable_numbers(
    observations: DataFrame,
    country_code: str = DEFAULT_COUNTRY_CODE,
    placeholders: Sequence[str] = PLACEHOLDER_VALUES,
) -> DataFrame:
    """Suggest corrected numbers for telecom values that the sender rejects or misdials.

    A misdial is dialling a fragment of the number, or keeping a leading zero after the country
    code. The sender never guesses, since a wrong guess discloses a pregnancy to a stranger. The
    suggestions are based on each patient's latest record and are for clinics to confirm.
    """
    telecom = F.col("telecom")
    number = F.col("number")
    primary, fallback = phones.split_phones(telecom).values()
    has_leading_zero = phones.format_dial_number(number, country_code).startswith(
        f"{country_code}0"
    )
    problem = (
        F.when(primary == "", "rejected")
        .when(F.length(primary) < phones.MIN_DIGITS, "fragment_dialled")
        .when(number.isin(primary, fallback) & has_leading_zero, "leading_zero")
    )
    subscriber_number = phones.normalize_subscriber_number(number, country_code)
    suggested_number = F.concat(F.lit(country_code), subscriber_number).alias(
        "suggested_number"
    )
    return (
        explode_telecoms(_get_latest_records(observations))
        .withColumn(
            "number", F.explode(phones.extract_phone_numbers(telecom, country_code))
        )
        .filter(
            problem.isNotNull()
            & ~number.isin(*placeholders)
            & (subscriber_number != "")
        )
        .select(
            "source",
            "patient_id",
            "telecom",
            problem.alias("problem"),
            suggested_number,
        )
        .distinct()
    )


def _get_latest_records(observations: DataFrame) -> DataFrame:
    """Return the latest observation for each server and patient id."""
    patient_rows = observations.filter(F.col("patient_id").isNotNull())
    return get_top_row_per_key(
        patient_rows,
        ["source", "patient_id"],
        F.desc("last_updated"),
        F.desc("observation_id"),
    )
