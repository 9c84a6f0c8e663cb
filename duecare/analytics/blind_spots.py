"""Find patients who should get a reminder but are missed by cohort selection."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecare.codes import PLACEHOLDER_VALUES
from duecare.functions.dates import local_to_instant
from duecare.functions.text import nullify_placeholders
from duecare.operators import cohort, exclusions, replay, staging
from duecare.operators.cohort import COHORT_COLUMNS
from duecare.operators.readings import visit_date
from duecare.operators.relational import lookup, null_safe_anti_join
from duecare.settings import RunSettings

_RECORD_KEY = ("source", "patient_id")


def find_records_dropped_by_dedup(
    observations: DataFrame,
    conditions: DataFrame,
    ledger: DataFrame,
    settings: RunSettings,
    placeholders: Sequence[str] = PLACEHOLDER_VALUES,
) -> DataFrame:
    """Find records that are due by their own estimates but dropped by identifier deduplication.

    Selection keeps one patient per identifier, so at most one of the patients sharing a null or
    placeholder identifier is reminded. Placeholders don't identify a patient, so they are not used
    to match conditions here. A record retained under another of its identifiers is not reported.
    """
    record_estimates = staging.select_highest_estimates(
        staging.get_candidate_estimates(observations, settings), per=_RECORD_KEY
    )
    # Fall back to the identifier as the join key for rows without a patient id.
    fallback_key = F.when(F.col("patient_id").isNull(), F.col("identifier")).alias(
        "stand_in"
    )
    retained = staging.select_highest_estimates(record_estimates).select(
        "*", fallback_key
    )
    dropped = null_safe_anti_join(
        record_estimates.select("*", fallback_key), retained, [*_RECORD_KEY, "stand_in"]
    )
    dropped_stages = staging.staged(dropped)
    due = staging.filter_due_on(
        dropped_stages, F.lit(settings.today), F.lit(settings.lead_days)
    )

    identifier = F.col("identifier")
    cleaned = due.withColumns(
        {
            "typed": identifier,
            "identifier": nullify_placeholders(identifier, *placeholders),
        }
    )
    cause = F.when(identifier.isNull(), "no_identifier").otherwise("shared_identifier")
    exclusion_records = cohort.get_todays_exclusions(conditions, ledger, settings)
    return (
        exclusions.with_matches(
            cleaned, exclusion_records, hot_keys=("identifier", "telecom")
        )
        .filter(exclusions.has_no_matches())
        .withColumns({"cause": cause, "identifier": F.col("typed")})
        .select(*COHORT_COLUMNS, "cause")
    )


def find_patients_missed_by_late_records(
    observations: DataFrame,
    conditions: DataFrame,
    ledger: DataFrame,
    run_dates: Collection[date],
    settings: RunSettings,
) -> DataFrame:
    """Find patients missed on each run date because of late-arriving records.

    Selection is replayed as if every visit had been stored by the end of its day. Only the first
    version of an observation is backdated, since later corrections are not ingestion delays.
    """
    corrected = (
        observations.groupBy("observation_id")
        .agg(
            F.min("last_updated").alias("first_stored"),
            F.max("last_updated").alias("latest"),
        )
        .filter(F.col("first_stored") < F.col("latest"))
    )
    stored_at = F.col("last_updated")
    visit_day_end = local_to_instant(
        F.date_add(visit_date(), 1).cast("timestamp_ntz"), settings.time_zone
    )
    adjusted_stored_at = F.when(stored_at > F.col("first_stored"), stored_at).otherwise(
        F.least(stored_at, visit_day_end)
    )
    backdated = lookup(observations, corrected, "observation_id").withColumn(
        "last_updated", adjusted_stored_at
    )
    backdated_matches = replay.replay_matches(
        backdated, conditions, ledger, run_dates, settings
    )
    actual_due = replay.replay_due_patients(observations, run_dates, settings)
    missed = null_safe_anti_join(
        backdated_matches.filter(F.col("copies") > 0),
        actual_due,
        ["identifier", "run_date"],
    )
    return missed.select("run_date", *COHORT_COLUMNS)
