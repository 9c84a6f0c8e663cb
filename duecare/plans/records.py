"""Patient analytics and data quality checks on the health records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from duecare.analytics import contacts, identities, pregnancies, visits
from duecare.codes import PLACEHOLDER_VALUES
from duecare.operators.readings import extract_distinct_readings
from duecare.plans.defaults import EXTRACT_RUN
from duecare.settings import RunSettings
from duecare.sources.tables import read_table, read_tables


def observation_code_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each server's codes and layouts to find dating readings cohort selection misses."""
    return pregnancies.profile_observation_codes(
        extract_distinct_readings(read_table(spark, data_dir, "observations"))
    )


def pregnancy_episodes(
    spark: SparkSession, data_dir: str, gap_days: int = 90
) -> DataFrame:
    """Group each patient's last menstrual period (LMP) dates into pregnancies, with end dates."""
    tables = read_tables(spark, data_dir, "observations", "conditions")
    return pregnancies.build_pregnancy_episodes(*tables, gap_days)


def visit_coverage(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = EXTRACT_RUN,
    records_from: date | None = None,
) -> DataFrame:
    """Count completed pregnancies per district that met the early-visit and visit-count targets."""
    observations = read_table(spark, data_dir, "observations")
    episodes = pregnancy_episodes(spark, data_dir)
    return pregnancies.compute_care_coverage(
        episodes, observations, settings.today, records_from
    )


def dating_disagreement(
    spark: SparkSession, data_dir: str, tolerance_weeks: float = 2
) -> DataFrame:
    """Find visits where the LMP date conflicts with the recorded gestational age."""
    observations = read_table(spark, data_dir, "observations")
    return pregnancies.find_gestational_age_conflicts(observations, tolerance_weeks)


def visit_gaps(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Summarize each patient's visits and count gaps exceeding the longest scheduled interval."""
    return visits.compute_visit_intervals(
        read_table(spark, data_dir, "observations"), settings.today
    )


def approx_sync_lag_quantiles(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Estimate per-server quantiles of the lag between a visit and its record being stored."""
    return visits.compute_sync_lag_quantiles(
        read_table(spark, data_dir, "observations"), settings
    )


def contact_directory(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """List each patient's names and raw phone numbers, with the numbers that would be dialled."""
    return contacts.build_contact_directory(
        read_table(spark, data_dir, "observations"), settings.country_code
    )


def shared_numbers(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Find normalized phone numbers shared by multiple patients."""
    observations = read_table(spark, data_dir, "observations")
    return contacts.find_shared_numbers(observations, settings.country_code)


def source_contact_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patient records per server with usable, missing or invalid contact details."""
    return contacts.summarize_contact_quality(
        read_table(spark, data_dir, "observations")
    )


def phone_repairs(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Find malformed phone numbers and suggest likely corrections."""
    observations = read_table(spark, data_dir, "observations")
    return contacts.find_recoverable_numbers(observations, settings.country_code)


def identifier_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifiers shared by multiple patient records."""
    return identities.find_identifier_collisions(
        read_table(spark, data_dir, "observations")
    )


def identity_clusters(
    spark: SparkSession, data_dir: str, fillers: Sequence[str] = PLACEHOLDER_VALUES
) -> DataFrame:
    """Group patient records into connected components by shared identifier or raw phone number."""
    return identities.cluster_linked_records(
        read_table(spark, data_dir, "observations"), fillers
    )


def approx_heavy_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identifiers and raw phone numbers frequent enough to indicate placeholder values."""
    return identities.find_frequent_match_keys(
        read_table(spark, data_dir, "observations")
    )
