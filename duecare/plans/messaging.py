"""Reports and audits of the reminders sent so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from duecare.analytics import attribution, audits, deliveries, report_summaries, visits
from duecare.delivery.outcomes import resolve_message_outcomes
from duecare.functions.messages import NAME_PARAMETER
from duecare.operators import cohort, staging
from duecare.plans.defaults import EXTRACT_RUN
from duecare.settings import RunSettings
from duecare.sources.gateway_log import parse_entries_for_day, parse_log_entries
from duecare.sources.tables import read_cohort_inputs, read_table, read_tables


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's delivery outcome, parsed from the raw gateway replies."""
    return resolve_message_outcomes(read_table(spark, data_dir, "send_attempts"))


def reply_attribution(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = EXTRACT_RUN,
    within_seconds: int = 60,
) -> DataFrame:
    """Match each message to its ledger row and flag unrecorded sends."""
    tables = read_tables(spark, data_dir, "send_attempts", "send_ledger")
    return attribution.attribute_messages(*tables, settings, within_seconds)


def fallback_effectiveness(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Compute daily failure counts for primary numbers and success rates for fallback numbers."""
    return deliveries.compute_fallback_rates(
        delivery_outcomes(spark, data_dir), settings.time_zone
    )


def ledger_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily outcomes and the 7-day delivery rate per template, including idle days."""
    return deliveries.compute_daily_trend(read_table(spark, data_dir, "send_ledger"))


def duplicate_sends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations of the once-a-day rule, by identifier and by raw phone number."""
    return deliveries.find_duplicate_sends(read_table(spark, data_dir, "send_ledger"))


def unreachable_patients(
    spark: SparkSession, data_dir: str, min_misses: int = 3
) -> DataFrame:
    """Find patients whose latest reminders all failed, so staff can get a working number."""
    return deliveries.find_unreached_patients(
        read_table(spark, data_dir, "send_ledger"), min_misses
    )


def approx_monthly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patients and phones each template reached, per month and overall."""
    return deliveries.estimate_monthly_reach(read_table(spark, data_dir, "send_ledger"))


def reminder_attendance(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = EXTRACT_RUN,
    within_days: int = visits.ATTENDANCE_DAYS,
) -> DataFrame:
    """Return each past reminder with the patient's previous and next visit."""
    tables = read_tables(spark, data_dir, "send_ledger", "observations")
    return visits.compute_reminder_attendance(*tables, settings, within_days)


def report_monthly_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the report's delivery outcomes by month and server."""
    return report_summaries.summarize_monthly_outcomes(
        read_table(spark, data_dir, "report_sheet")
    )


def report_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients processed and reached by city, district and trimester, with subtotals."""
    return report_summaries.summarize_reach_by_area(
        read_table(spark, data_dir, "report_sheet")
    )


def run_totals(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Compute a run's control totals: cohort rows, gateway log entries and report rows."""
    matched = cohort.get_due_patients_with_matches(
        *read_cohort_inputs(spark, data_dir), settings
    )
    responses, report = read_tables(spark, data_dir, "gateway_log", "report_sheet")
    return audits.compute_control_totals(matched, parse_log_entries(responses), report)


def gateway_name_check(
    spark: SparkSession,
    data_dir: str,
    settings: RunSettings = EXTRACT_RUN,
    key: str = NAME_PARAMETER,
) -> DataFrame:
    """Flag due patients whose name appears in today's gateway log entries."""
    observations, responses = read_tables(
        spark, data_dir, "observations", "gateway_log"
    )
    due_patients = staging.get_due_patients(observations, settings).select(
        "identifier", "patient_id", "name"
    )
    entries = parse_entries_for_day(responses, settings.today, settings.template_id)
    return audits.with_logged_flag(due_patients, entries, key)


def ledger_gateway_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the ledger and the gateway log, by day, template and name."""
    ledger, responses = read_tables(spark, data_dir, "send_ledger", "gateway_log")
    return audits.reconcile_ledger_with_gateway(ledger, parse_log_entries(responses))


def ledger_report_reconciliation(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Find mismatches between the ledger and the report, e.g. from a lost batch or aborted run."""
    tables = read_tables(spark, data_dir, "send_ledger", "report_sheet")
    return audits.reconcile_ledger_with_report(*tables, settings.template_id)


def missed_run_days(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Report, for each day, whether the job was triggered and whether it wrote ledger rows."""
    tables = read_tables(spark, data_dir, "run_triggers", "send_ledger")
    return audits.reconcile_triggers_with_ledger(*tables, settings)


def sent_after_exclusion(
    spark: SparkSession, data_dir: str, settings: RunSettings = EXTRACT_RUN
) -> DataFrame:
    """Find reminders sent when an excluding condition had already been recorded."""
    tables = read_tables(spark, data_dir, "send_ledger", "conditions")
    return audits.find_sends_to_excluded_patients(*tables, settings)
