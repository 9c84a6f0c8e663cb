"""Select the cohort of patients to remind, for a single campaign or for all campaigns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.operators import estimates, exclusions, staging
from duecare.operators.contacts import with_min_contact
from duecare.operators.relational import repeat_rows
from duecare.settings import RunSettings
from duecare.sources.campaigns import get_all_campaign_settings
from duecare.sources.ledger import get_handled_contacts, logged_on
from duecare.sources.schemas import column_names

COHORT_SCHEMA = """
    source string, patient_id string, identifier string, name string, telecom string,
    district string, city string, last_mens_date string, gestational_age bigint, trimester bigint,
    last_visit_date string, next_visit_date date
"""
COHORT_COLUMNS = column_names(COHORT_SCHEMA)


def get_todays_exclusions(
    conditions: DataFrame, ledger: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return the excluding conditions and ledger rows that apply today."""
    return exclusions.union_exclusions(
        exclusions.get_excluding_conditions(conditions, settings),
        get_handled_contacts(ledger, settings.today, settings.template_id),
    )


def with_todays_match_counts(
    patients: DataFrame, conditions: DataFrame, ledger: DataFrame, settings: RunSettings
) -> DataFrame:
    """Add the counts of the conditions and ledger rows that match each patient today."""
    return exclusions.with_matches(
        patients, get_todays_exclusions(conditions, ledger, settings)
    )


def get_due_patients_with_matches(
    observations: DataFrame,
    conditions: DataFrame,
    ledger: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Return due patients with their exclusion match counts and cohort row count (``copies``)."""
    due_patients = staging.get_due_patients(observations, settings)
    return with_todays_match_counts(due_patients, conditions, ledger, settings)


def due_cohort(
    observations: DataFrame,
    conditions: DataFrame,
    ledger: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Return today's cohort. See :func:`exclusions.with_matches` for when patients are repeated."""
    return expand_to_cohort_rows(
        get_due_patients_with_matches(observations, conditions, ledger, settings)
    )


def select_cohort_patients(
    observations: DataFrame,
    conditions: DataFrame,
    ledger: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Return one row per patient in today's cohort."""
    matched = get_due_patients_with_matches(observations, conditions, ledger, settings)
    return matched.filter(F.col("copies") > 0).select(*COHORT_COLUMNS)


def build_cohort_without_matches(
    observations: DataFrame,
    conditions: DataFrame,
    ledger: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Build today's cohort using the conservative rule that any match excludes a patient."""
    matched = get_due_patients_with_matches(observations, conditions, ledger, settings)
    return matched.filter(exclusions.has_no_matches()).select(*COHORT_COLUMNS)


def build_campaign_cohorts(
    observations: DataFrame,
    conditions: DataFrame,
    ledger: DataFrame,
    campaigns: DataFrame,
    settings: RunSettings,
) -> DataFrame:
    """Build today's cohort for every campaign in a single scan of the observations.

    Template, channel, lookback and lead time come from ``campaigns``, the rest from ``settings``.
    Patients are staged once per distinct lookback, regardless of how many campaigns share it.
    """
    today = F.lit(settings.today)
    lookback = F.col("lookback_weeks")
    runs = get_all_campaign_settings(campaigns, settings.run_at)
    lookbacks = sorted({run.lookback_weeks for run in runs})

    visited_after = settings.today - timedelta(weeks=max(lookbacks, default=0))
    candidates = (
        with_min_contact(
            estimates.extract_dating_readings(
                observations, visited_after, settings.strict
            )
        )
        .withColumn("gestational_age", estimates.gestational_age_on(today))
        .withColumn("lookback_weeks", F.explode(F.lit(lookbacks).cast("array<int>")))
        .filter(estimates.last_valid_epoch_day(lookback) >= F.unix_date(today))
    )
    stages = staging.staged(
        staging.select_highest_estimates(candidates, per=["lookback_weeks"])
    )
    per_campaign = stages.select("*", F.inline(_runs_to_array_literal(runs))).filter(
        lookback == F.col("weeks")
    )
    due_patients = staging.filter_due_on(per_campaign, today, F.col("lead_days"))

    exclusion_rows = exclusions.union_exclusions(
        exclusions.get_excluding_conditions(conditions, settings),
        ledger.filter(logged_on() == today).select(
            "identifier", "mobile_no", "template"
        ),
    ).withColumns({"first_day": today, "last_day": today})
    matched = exclusions.with_matches_per_run(
        due_patients.withColumn("run_date", today), exclusion_rows
    )
    return expand_to_cohort_rows(matched, "template_id", "channel_id")


def _runs_to_array_literal(runs: list[RunSettings]) -> Column:
    fields = (
        (run.template_id, run.channel_id, run.lookback_weeks, run.lead_days)
        for run in runs
    )
    return F.array(*(F.struct(*map(F.lit, values)) for values in fields)).cast(
        "array<struct<template_id: string, channel_id: string, weeks: int, lead_days: int>>"
    )


def expand_to_cohort_rows(matched: DataFrame, *run_columns: str) -> DataFrame:
    """Select the run and cohort columns and repeat each patient row ``copies`` times."""
    return repeat_rows(
        matched.select(*run_columns, *COHORT_COLUMNS, "copies"), "copies"
    )
