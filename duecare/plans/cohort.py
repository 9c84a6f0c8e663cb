"""Plans for selecting the cohort of patients due a reminder, including intermediate steps."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from duecare.analytics import blind_spots, caseload
from duecare.functions.schedule import LONGEST_CADENCE_DAYS
from duecare.operators import cohort, estimates, exclusions, replay, staging
from duecare.plans.defaults import EXTRACT_RUN, resolve_output_dir
from duecare.settings import RunSettings
from duecare.sources.ledger import get_handled_contacts
from duecare.sources.stored import PartitionedTable
from duecare.sources.tables import read_cohort_inputs, read_table, read_tables


def gestational_estimates(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Return all gestational age estimates from recent visits.

    Each estimate is derived from a last menstrual period (LMP) date or a recorded age.
    """
    return estimates.get_gestational_estimates(
        read_table(spark, data_dir, "observations"), settings
    )


def pregnancy_stage(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Return each patient's highest estimate, with the derived trimester and visit cadence."""
    return staging.get_pregnancy_stages(
        read_table(spark, data_dir, "observations"), settings
    )


def due_patients(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Return the patients due a reminder today, before exclusions are applied."""
    due_df = staging.get_due_patients(
        read_table(spark, data_dir, "observations"), settings
    )
    return due_df.select(*cohort.COHORT_COLUMNS, "day_diff", "due_rule")


def excluding_conditions(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Return the identifiers and phone strings of recent conditions that suppress reminders."""
    return exclusions.get_excluding_conditions(
        read_table(spark, data_dir, "conditions"), settings
    )


def sent_identifiers_today(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Return the contacts already recorded in the send ledger today for the template."""
    ledger = read_table(spark, data_dir, "send_ledger")
    return get_handled_contacts(ledger, settings.today, settings.template_id)


def due_cohort(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Return today's due patients, except those excluded by a condition or already processed."""
    return cohort.due_cohort(*read_cohort_inputs(spark, data_dir), settings)


def due_cohort_either_key(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Return today's cohort, also excluding phone matches on conditions with no identifier."""
    return cohort.build_cohort_without_matches(
        *read_cohort_inputs(spark, data_dir), settings
    )


def all_campaigns_cohort(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Return today's cohort for every configured campaign."""
    campaigns = read_table(spark, data_dir, "campaigns")
    return cohort.build_campaign_cohorts(
        *read_cohort_inputs(spark, data_dir), campaigns, settings
    )


def cohort_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = EXTRACT_RUN,
    first_day: date | None = None,
    last_day: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the patients who were due but never processed, partitioned by ``run_date``.

    The default date range spans the longest visit cadence and ends today. Existing partitions in
    the range are overwritten, and the full table is returned.
    """
    run_dates = _date_range(first_day, last_day or settings.today)
    table_dir = resolve_output_dir(spark, out_dir, "backfill")
    table = PartitionedTable(spark, table_dir, "run_date", replay.DATED_COHORT_SCHEMA)
    inputs = read_cohort_inputs(spark, data_dir)
    cohorts = replay.replay_cohorts(*inputs, run_dates, settings)
    table.replace(cohorts.hint("rebalance", "run_date"), run_dates)
    return table.read()


def visit_estimate_maxima(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Return the maximum LMP date, gestational age and trimester per patient, contact and visit."""
    return staging.aggregate_visit_maxima(
        gestational_estimates(spark, data_dir, settings)
    )


def latest_lmp_per_patient(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Return the visit with the latest LMP date for each identifier."""
    return staging.select_latest_period_dates(
        visit_estimate_maxima(spark, data_dir, settings)
    )


def cohort_funnel(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Count the patients remaining after each step of today's cohort selection."""
    return caseload.compute_selection_funnel(
        *read_cohort_inputs(spark, data_dir), settings
    )


def exclusion_audit(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Report each due patient's condition and ledger matches, broken down by join key."""
    return caseload.get_exclusion_reasons(
        *read_cohort_inputs(spark, data_dir), settings
    )


def reminder_calendar(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = EXTRACT_RUN,
    horizon_days: int = LONGEST_CADENCE_DAYS,
) -> DataFrame:
    """Forecast each staged patient's reminder dates within ``horizon_days``."""
    stages = pregnancy_stage(spark, data_dir, settings)
    return caseload.forecast_reminders(stages, settings, horizon_days)


def district_caseload(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Count today's staged, due and selected patients by city and district."""
    progress = caseload.get_selection_progress(
        *read_cohort_inputs(spark, data_dir), settings
    )
    return caseload.count_caseload_by_district(progress)


def overdue_patients(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Find pregnant patients whose time since their last visit exceeds their visit cadence."""
    tables = read_tables(spark, data_dir, "observations", "conditions")
    return caseload.find_overdue_patients(*tables, settings)


def shadowed_patients(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Find patients due today whose records are dropped when deduplicating by identifier."""
    return blind_spots.find_records_dropped_by_dedup(
        *read_cohort_inputs(spark, data_dir), settings
    )


def late_record_misses(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = EXTRACT_RUN,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Find past reminders that were missed solely because of late-arriving visit records."""
    run_dates = _date_range(first_day, last_day or settings.today)
    inputs = read_cohort_inputs(spark, data_dir)
    return blind_spots.find_patients_missed_by_late_records(
        *inputs, run_dates, settings
    )


def _date_range(first_day: date | None, last_day: date) -> list[date]:
    first_day = first_day or last_day - timedelta(days=LONGEST_CADENCE_DAYS - 1)
    if first_day > last_day:
        raise ValueError(f"the first day {first_day} is after the last day {last_day}")
    return [
        first_day + timedelta(days=n) for n in range((last_day - first_day).days + 1)
    ]
