"""Replay point-in-time cohort selection for multiple historical run dates at once."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.codes import PREGNANCY_DAYS
from duecare.functions.dates import utc_date
from duecare.operators import estimates, exclusions, staging
from duecare.operators.cohort import COHORT_SCHEMA, expand_to_cohort_rows
from duecare.operators.contacts import with_min_contact
from duecare.settings import RunSettings
from duecare.sources.ledger import logged_on

DATED_COHORT_SCHEMA = f"run_date date, {COHORT_SCHEMA}"


def replay_cohorts(
    observations: DataFrame,
    conditions: DataFrame,
    ledger: DataFrame,
    run_dates: Collection[date],
    settings: RunSettings,
) -> DataFrame:
    """Rebuild the cohort for each of ``run_dates`` in a single scan of the observations.

    Each date uses only health records stored by the time of day of ``settings.run_at``, so later
    records never change its result. All ledger rows for that date apply, so the remaining patients
    were not handled at any point that day.
    """
    matched = replay_matches(observations, conditions, ledger, run_dates, settings)
    return expand_to_cohort_rows(matched, "run_date")


def replay_matches(
    observations: DataFrame,
    conditions: DataFrame,
    ledger: DataFrame,
    run_dates: Collection[date],
    settings: RunSettings,
) -> DataFrame:
    """Return the result of :func:`get_due_patients_with_matches` as of each ``run_date``."""
    due_patients = replay_due_patients(observations, run_dates, settings)
    first_date = F.lit(min(run_dates))
    last_date = F.lit(max(run_dates))
    recent = conditions.filter(exclusions.is_active_on(first_date))
    available = recent.filter(_is_stored_as_of(max(run_dates), settings))
    condition_contacts = exclusions.explode_condition_contacts(
        available, settings.excluding_codes
    ).select(
        "identifier",
        "telecom",
        F.greatest(_first_available_run_date(settings), first_date).alias("first_day"),
        F.least(F.date_add("updated_on", PREGNANCY_DAYS - 1), last_date).alias(
            "last_day"
        ),
    )
    handled_contacts = ledger.filter(
        (F.col("template") == settings.template_id)
        & logged_on().between(first_date, last_date)
    ).withColumns({"first_day": logged_on(), "last_day": logged_on()})
    return exclusions.with_matches_per_run(
        due_patients.withColumn("template_id", F.lit(settings.template_id)),
        exclusions.union_exclusions(condition_contacts, handled_contacts),
    )


def replay_due_patients(
    observations: DataFrame, run_dates: Collection[date], settings: RunSettings
) -> DataFrame:
    """Return the due patients for each ``run_date``, before exclusions are applied.

    An estimate is valid from the day it becomes available until its visit leaves the lookback
    window. It is exploded over those days only, so the work doesn't grow with the replay length.
    """
    first_date = min(run_dates)
    last_date = max(run_dates)
    visited_after = first_date - timedelta(weeks=settings.lookback_weeks)
    readings = estimates.extract_dating_readings(
        observations.filter(_is_stored_as_of(last_date, settings)),
        visited_after,
        settings.strict,
    )
    valid_from = F.unix_date(
        F.greatest(_first_available_run_date(settings), F.lit(first_date))
    )
    valid_to = F.least(
        estimates.last_valid_epoch_day(F.lit(settings.lookback_weeks)),
        F.unix_date(F.lit(last_date)),
    )
    epoch_days = ", ".join(str((day - date(1970, 1, 1)).days) for day in run_dates)
    run_date = F.col("run_date")
    candidates = (
        with_min_contact(readings.filter(valid_from <= valid_to))
        .withColumn(
            "day_number", F.explode(F.sequence(valid_from, valid_to.cast("int")))
        )
        .filter(f"day_number IN ({epoch_days})")
        .withColumn("run_date", F.date_from_unix_date("day_number"))
        .withColumn("gestational_age", estimates.gestational_age_on(run_date))
    )
    stages = staging.staged(
        staging.select_highest_estimates(candidates, per=["run_date"])
    )
    return staging.filter_due_on(stages, run_date, F.lit(settings.lead_days))


def _first_available_run_date(settings: RunSettings) -> Column:
    """Return the first run date on which a record is available at the scheduled run time."""
    lag_micros = _run_offset(settings) // timedelta(microseconds=1) + 1
    return F.date_add(
        utc_date(F.timestamp_micros(F.unix_micros("last_updated") - lag_micros)), 1
    )


def _run_offset(settings: RunSettings) -> timedelta:
    """Return the run's start offset from midnight UTC on its run date; negative if earlier."""
    return settings.run_at - datetime.combine(settings.today, time(), timezone.utc)


def _is_stored_as_of(run_date: date, settings: RunSettings) -> Column:
    run_at = datetime.combine(run_date, time(), timezone.utc) + _run_offset(settings)
    return F.col("last_updated") <= F.lit(run_at)
