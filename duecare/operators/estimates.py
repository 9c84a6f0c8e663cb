"""Estimate gestational age from the last menstrual period (LMP) or an age recorded at a visit."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duecare.codes import DATING_CODES, LMP_CODE, PREGNANCY_DAYS
from duecare.functions.dates import parse_date, weeks_between
from duecare.functions.numbers import parse_rounded, parse_whole
from duecare.operators.contacts import is_empty, explode_names, explode_telecoms
from duecare.operators.readings import (
    is_top_level,
    origin,
    extract_raw_readings,
    visit_date,
)
from duecare.operators.relational import with_columns_computed_once
from duecare.settings import RunSettings
from duecare.sources.schemas import QUARANTINE, VISIT_MONTH

ESTIMATE_COLUMNS = (
    "source",
    "patient_id",
    "identifier",
    "name",
    "telecom",
    "district",
    "city",
    "last_mens_date",
    "last_visit_date",
    "gestational_age",
)


def extract_dating_readings(
    observations: DataFrame, visited_after: date, strict: bool = False
) -> DataFrame:
    """Extract pregnancy dating readings for patients with a name, a telecom and a recent visit.

    Each reading gives the gestational age ``weeks_then`` on the reference date ``dated_on``: zero
    weeks on the LMP date, or the recorded age on the visit date. These values are independent of
    the run date, so one scan can serve many run dates.
    """
    parsed_visit_date = _validate_parsed(
        visit_date(), F.col("last_visit_date"), "visit date", strict
    )
    recent = (
        _prune_old_observations(observations, visited_after, strict)
        .withColumn("visit_date", parsed_visit_date)
        .filter(F.col("visit_date") > F.lit(visited_after))
    )
    contactable = recent.filter(~is_empty("names") & ~is_empty("telecoms"))
    # A null active flag is accepted for components, but not for top-level values.
    is_active = (F.col("active") == "true") | (
        F.col("active").isNull() & ~is_top_level()
    )
    readings = extract_raw_readings(contactable, DATING_CODES).filter(is_active)

    is_lmp = F.col("code") == LMP_CODE
    date_text = F.col("date_text")
    number_text = F.col("number_text")
    lmp_date = _validate_parsed(parse_date(date_text), date_text, "period date", strict)
    recorded_age = F.when(is_top_level(), parse_rounded(number_text)).otherwise(
        parse_whole(number_text)
    )
    return with_columns_computed_once(
        readings,
        last_mens_date=F.when(is_lmp, date_text).otherwise(""),
        dated_on=F.when(is_lmp, lmp_date).otherwise(F.col("visit_date")),
        weeks_then=F.when(is_lmp, 0).otherwise(
            _validate_parsed(recorded_age, number_text, "age", strict)
        ),
    ).filter(F.col("dated_on").isNotNull())


def gestational_age_on(day: Column) -> Column:
    """Return the gestational age in weeks on ``day``; null if the recorded age is unparseable."""
    return F.try_add("weeks_then", weeks_between(day, F.col("dated_on")))


def last_valid_epoch_day(lookback_weeks: Column) -> Column:
    """Return the last run date, in epoch days, when a reading's visit and LMP dates are valid."""
    visit_expiry = F.unix_date("visit_date") + 7 * lookback_weeks.cast("long")
    lmp_expiry = F.when(
        F.col("last_mens_date") != "", F.unix_date("dated_on") + PREGNANCY_DAYS
    )
    return F.least(visit_expiry, lmp_expiry) - 1


def get_current_estimates(observations: DataFrame, settings: RunSettings) -> DataFrame:
    """Return the dating readings valid today with ``gestational_age``. Contacts remain arrays."""
    today = F.lit(settings.today)
    readings = extract_dating_readings(
        observations, settings.visited_after, settings.strict
    )
    valid_readings = readings.filter(
        last_valid_epoch_day(F.lit(settings.lookback_weeks)) >= F.unix_date(today)
    )
    return valid_readings.withColumn("gestational_age", gestational_age_on(today))


def get_gestational_estimates(
    observations: DataFrame, settings: RunSettings
) -> DataFrame:
    """Return today's estimates per name and telecom, keeping duplicates and all versions."""
    estimates = explode_telecoms(
        explode_names(get_current_estimates(observations, settings))
    )
    return estimates.select(
        "observation_id", origin().alias("origin"), *ESTIMATE_COLUMNS
    )


def _prune_old_observations(
    observations: DataFrame, visited_after: date, strict: bool
) -> DataFrame:
    """Prune old observations at scan time. Strict mode keeps unparseable dates for validation."""
    if VISIT_MONTH in observations.columns:
        month = F.col(VISIT_MONTH).cast("string")
        is_recent = month >= visited_after.replace(day=1).isoformat()
        observations = observations.filter(
            F.when(month == QUARANTINE, strict).otherwise(is_recent)
        )
    if strict:
        return observations
    # Zero-padding is optional, so only the year can be compared lexicographically.
    return observations.filter(F.col("last_visit_date") >= f"{visited_after.year:04}")


def _validate_parsed(
    parsed: Column, raw_text: Column, label: str, strict: bool
) -> Column:
    if not strict:
        return parsed
    message = F.format_string(
        f"unreadable {label} '%s' in observation %s", raw_text, "observation_id"
    )
    return F.coalesce(parsed, F.when(raw_text.isNotNull(), F.raise_error(message)))
