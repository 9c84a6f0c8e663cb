"""The send ledger: one row per handled patient, and the only state that affects the next run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.codes import MISSING_TEXT
from duecare.functions.messages import SENT
from duecare.functions.phones import split_ledger_phones
from duecare.functions.text import nullify_placeholders
from duecare.sources import schemas

LEDGER_COLUMNS = schemas.column_names(schemas.SEND_LEDGER)


def logged_on() -> Column:
    """Return the local date of a ledger row."""
    return F.col("logged_at").cast("date")


def has_patient_id() -> Column:
    """Return whether a ledger row has a patient id other than the missing-value placeholder."""
    return F.col("patient_id") != MISSING_TEXT


def was_sent() -> Column:
    """Return whether a ledger row records a delivered message."""
    return F.col("status") == SENT


def explode_suppression_keys(ledger: DataFrame) -> DataFrame:
    """Explode each row by its non-null suppression keys (identifier, phone); add ``local_date``."""
    suppression_keys = F.create_map(
        F.lit("identifier"), "identifier", F.lit("mobile"), "mobile_no"
    )
    exploded_df = ledger.select(
        *LEDGER_COLUMNS,
        logged_on().alias("local_date"),
        F.explode(suppression_keys).alias("key_kind", "key_value"),
    )
    return exploded_df.filter(F.col("key_value").isNotNull())


def get_handled_contacts(ledger: DataFrame, day: date, template_id: str) -> DataFrame:
    """Return the identifiers and raw phones logged for a day and template, regardless of status."""
    handled_df = ledger.filter(
        (F.col("template") == template_id) & (logged_on() == F.lit(day))
    )
    return handled_df.select("identifier", "mobile_no")


def clean_ledger(ledger: DataFrame) -> DataFrame:
    """Replace placeholders with nulls and deduplicate rows, counting occurrences in ``copies``."""
    cleaned_columns = {
        name: nullify_placeholders(F.col(name), MISSING_TEXT)
        for name in ("patient_id", "identifier", "name")
    }
    deduplicated_df = (
        ledger.withColumns(cleaned_columns)
        .groupBy(*LEDGER_COLUMNS)
        .agg(F.count("*").alias("copies"))
    )
    derived_columns = {
        **split_ledger_phones(F.col("mobile_no")),
        "local_date": logged_on(),
    }
    return deduplicated_df.withColumns(derived_columns).select(
        *LEDGER_COLUMNS, *derived_columns, "copies"
    )
